"""Default notice templates for licence scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice. Key phrases, in braces, are required; other words only add to the score.

    A ``base`` template is a standalone phrase that is reported wherever it occurs.
    """

    label: str
    text: str
    base: bool = False


# The standard wording of common licence notices, with SPDX-style labels.
TEMPLATES = (
    Template("cc-by", "{CC BY}", base=True),
    Template("gpl", "{General Public License}", base=True),
    Template("reserved", "{All rights reserved}", base=True),
    Template("agpl", "under the terms of the GNU {Affero General Public License}"),
    Template("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    Template("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template("bsd", "{SPDX-License-Identifier: BSD}"),
    Template(
        "cc-by",
        "licensed under a {Creative Commons Attribution} 4.0 International License",
    ),
    Template("cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
    Template(
        "cc-by-nc",
        "licensed under a {Creative Commons Attribution-NonCommercial} License",
    ),
    Template("cc-by-nd", "Licensed under {CC BY-ND} 4.0"),
    Template("cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    Template(
        "cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike} License"
    ),
    Template("cc0-1.0", "{CC0 1.0} Universal Public Domain Dedication"),
    Template("gpl", "{SPDX-License-Identifier: GPL}"),
    Template("gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"),
    Template("gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"),
    Template(
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; either {version 2} of the License",
    ),
    Template(
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, either {version 3} of the License",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template("lgpl", "under the terms of the GNU {Lesser General Public License}"),
    Template("mit", "Released under the {MIT License}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy} of this "
        "software and associated documentation files",
    ),
    Template("mit", "{SPDX-License-Identifier: MIT}"),
    Template(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)
