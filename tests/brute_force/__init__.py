"""Reference implementations of the checks: plain loops over small inputs, with no library code.

Each function named after a query takes ``InMemoryTables`` and yields that query's expected rows
as tuples, excluding free-text columns.
"""

import re
from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

ASSEMBLIES = ("GRCh38", "GRCm39")


class InMemoryTables:
    """The Parquet tables in a folder, lazily loaded and cached as lists of records."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        setattr(self, name, [SimpleNamespace(**row) for row in rows])
        return getattr(self, name)

    @cached_property
    def files(self):
        """The staged files, each with its ``raw`` lines, ``lines`` and alignment ``records``."""
        lines_by_file = group_by(self.staged_lines, lambda line: line.file_id)
        records_by_file = group_by(
            self.staged_alignments, lambda record: record.file_id
        )
        return [
            text_file(
                sorted(
                    (line.line_no, line.line_text)
                    for line in lines_by_file[file.file_id]
                ),
                records=sorted(
                    records_by_file[file.file_id], key=lambda record: record.record_no
                ),
                **vars(file),
            )
            for file in self.staged_files
        ]

    def of_format(self, *formats):
        return [file for file in self.files if file.file_format in formats]


def text_file(raw, **arguments):
    lines = [(line_no, text.removesuffix("\r")) for line_no, text in raw]
    return SimpleNamespace(raw=dict(raw), lines=lines, **arguments)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def is_number(text):
    return bool(
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    )


def upper(text):
    return "".join(char.upper() if char.isascii() else char for char in text)
