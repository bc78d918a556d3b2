from types import SimpleNamespace

import yaml


class TagIgnoringLoader(yaml.SafeLoader):
    """YAML loader that ignores custom tags on mappings and sequences."""

    def construct_untagged(self, suffix, node):
        if isinstance(node, yaml.MappingNode):
            return self.construct_mapping(node, deep=True)
        return self.construct_sequence(node, deep=True)


TagIgnoringLoader.add_multi_constructor("", TagIgnoringLoader.construct_untagged)


def _get_typed_field(mapping, key, kind):
    if type(mapping) is not dict or type(mapping.get(key)) not in (kind, type(None)):
        raise ValueError(key)
    return mapping.get(key)


def _walk_regions(regions, prefix):
    for i, region in enumerate(regions or [], 1):
        string_fields = [
            _get_typed_field(region, key, str) for key in ("region_id", "sequence")
        ]
        bounds = [_get_typed_field(region, key, int) for key in ("min_len", "max_len")]
        onlist = _get_typed_field(
            _get_typed_field(region, "onlist", dict) or {}, "filename", str
        )
        yield f"{prefix}{i}", *string_fields, *bounds, onlist
        yield from _walk_regions(
            _get_typed_field(region, "regions", list), f"{prefix}{i}."
        )


def read(file):
    """Parse a seqspec file into (document, regions), or return (None, []) if it is malformed."""
    try:
        document = yaml.load(
            "".join(f"{text}\n" for text in file.raw.values()), TagIgnoringLoader
        )
        return document, list(
            _walk_regions(_get_typed_field(document, "library_spec", list), "")
        )
    except (yaml.YAMLError, ValueError):
        return None, []


def documents(data):
    return [file for file in data.files if file.content_type == "seqspec"]


def spec_regions(data):
    return [
        (file.file_id, *region) for file in documents(data) for region in read(file)[1]
    ]


def verdict(file, names):
    document, regions = read(file)
    if document is None:
        return "unreadable", []
    if document.get("seqspec_version") != "0.3.0":
        return "wrong version", []
    messages = []
    for _, region_id, sequence, min_len, max_len, onlist in regions:
        if (
            None not in (sequence, min_len, max_len)
            and not min_len <= len(sequence) <= max_len
        ):
            messages.append(
                f"'{region_id}' sequence '{sequence}' has length {len(sequence)}, "
                f"expected range ({min_len}, {max_len})"
            )
        if (
            file.validate_onlist_files is not False
            and onlist is not None
            and onlist not in names
        ):
            messages.append(f"{onlist} does not exist")
    return "rule errors" if messages else "valid", sorted(messages)


def get_staged_file_names(data):
    return {file.file_path.split("/")[-1] for file in data.files}


def spec_file_check(data):
    names = get_staged_file_names(data)
    return [(file.file_id, *verdict(file, names)) for file in documents(data)]


def _flatten_regions(regions):
    for region in regions or []:
        yield region
        yield from _flatten_regions(region.get("regions"))


def _find_read_errors(document, names):
    for region in _flatten_regions(document.get("library_spec")):
        _get_typed_field(region, "sequence_type", str)
    root_regions = document.get("library_spec") or []
    modalities = [
        _get_typed_field({0: value}, 0, str)
        for value in _get_typed_field(document, "modalities", list) or []
    ]
    if not modalities:
        yield "document", "no_modalities"
    for n, modality in enumerate(modalities):
        if modality is not None and modality in modalities[:n]:
            yield f"modality {n + 1}", "duplicate_modality"
        if modality is None or modality not in [
            root.get("region_id") for root in root_regions
        ]:
            yield f"modality {n + 1}", "modality_region"
    seen_ids = []
    seen_primer_strands = []
    file_counts = []
    for n, read_spec in enumerate(
        _get_typed_field(document, "sequence_spec", list) or [], 1
    ):
        string_fields = [
            _get_typed_field(read_spec, key, str)
            for key in ("read_id", "modality", "primer_id", "strand")
        ]
        bounds = [
            _get_typed_field(read_spec, key, int) for key in ("min_len", "max_len")
        ]
        files = [
            _get_typed_field(file, "filename", str)
            for file in _get_typed_field(read_spec, "files", list) or []
        ]
        read_id, modality, primer, strand = string_fields
        modality_regions = _flatten_regions(
            [root for root in root_regions if root.get("region_id") == modality]
        )
        file_counts.append(len(files))
        rules = {
            "required": ([], None in string_fields + bounds),
            "strand": ([strand], strand not in ("pos", "neg")),
            "length_order": ([], None not in bounds and bounds[0] > bounds[1]),
            "duplicate_id": ([read_id], read_id in seen_ids),
            "duplicate_primer": (
                [primer, strand],
                (primer, strand) in seen_primer_strands,
            ),
            "read_modality": ([modality], modality not in modalities),
            "primer": (
                [primer, modality],
                all(r.get("region_id") != primer for r in modality_regions),
            ),
            "read_file": ([], not set(files) <= names),
            "file_count": ([], len(files) != file_counts[0]),
        }
        seen_ids.append(read_id)
        seen_primer_strands.append((primer, strand))
        for rule, (required_values, is_violated) in rules.items():
            if is_violated and None not in required_values:
                yield f"read {n}", rule


def spec_read_errors(data):
    names = get_staged_file_names(data)
    for row in data.spec_documents:
        document, _ = read(SimpleNamespace(raw={1: row.document_text}))
        if document and document.get("seqspec_version") == "0.3.0":
            try:
                yield from [
                    (row.document_id, *error)
                    for error in _find_read_errors(document, names)
                ]
            except ValueError:
                continue
