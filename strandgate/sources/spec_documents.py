"""Parse sequencing-spec documents from YAML lines into flat rows.

YAML is not splittable, so each document is streamed through the parser in line order, and
documents are distributed across tasks. Each node is emitted once, however many aliases refer to it,
and ``expand_aliases`` uses joins to produce a row for every occurrence.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from hashlib import md5
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandgate.runtime import (
    get_max_value_bytes,
    materialize_with_metrics,
    scratch_table,
)
from strandgate.scaling.joins import Lookup, union_all
from strandgate.sources.objects import batch_by_size
from strandgate.sources.plain_yaml import Other, load_plain_yaml, require_parser
from strandgate.sources.vast_values import MIN_OVERSIZED_LENGTH, format_preview

_ROW_SCHEMA = """file_id BIGINT, validate_onlist_files BOOLEAN, kind STRING, problem STRING,
    misfit STRING, version STRING, modality_count BIGINT, region_count DOUBLE, part BIGINT,
    path STRING, times DOUBLE, target BIGINT, id STRING, sequence STRING, min_len BIGINT,
    max_len BIGINT, onlist_filename STRING, sequence_type STRING, modality STRING, primer_id STRING,
    strand STRING, filenames ARRAY<STRING>, file_count BIGINT, sequence_length BIGINT"""

# The keys used by the validation rules.
_SPEC_KEYS = frozenset(
    """seqspec_version modalities library_spec regions region_id sequence sequence_type min_len
    max_len onlist sequence_spec read_id modality primer_id strand files filename""".split()
)

# Thirty lines of nested aliases can expand to enough rows to overflow a 64-bit count.
COUNT_OVERFLOW = 2.0**63

# Size limit divisor: a row holds several strings, at up to four bytes per character, and messages quoting them.
_ROW_SALTS = 64

# An (item kind, value) pair, where the value is a list or one of its items.
Node = tuple[str, object]


def read_specs(chunks: DataFrame) -> DataFrame:
    """Flatten documents (file_id, validate_onlist_files) from ``text`` chunks ordered by ``position``.

    Each document yields one 'document' row with its version or parse error (``problem``). A parsed
    document also yields one row per 'region', 'read' and 'modality' it defines, with the occurrence
    count in ``times``. A node referenced more than once starts a new ``part``, with an 'alias' row
    for each reference; ``path`` is relative to the root of its part. A type mismatch in the
    modalities, reads or sequence types is reported in ``misfit``, and the document's modality and
    read rows are dropped. Oversized strings are truncated to a preview.
    """
    require_parser()
    max_length = max(
        get_max_value_bytes(chunks.sparkSession) // _ROW_SALTS, MIN_OVERSIZED_LENGTH
    )
    schema = StructType.fromDDL(_ROW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        rows = (
            {
                "file_id": file_id,
                "validate_onlist_files": validate_onlist_files,
                **_held(row, max_length),
            }
            for (file_id, validate_onlist_files), document in groupby(
                records, itemgetter(0, 1)
            )
            for row in _flatten_document(map(itemgetter(2), document))
        )
        return (
            pa.RecordBatch.from_pylist(row_batch, arrow_schema)
            for row_batch in batch_by_size(rows)
        )

    sorted_chunks = chunks.repartition("file_id").sortWithinPartitions(
        "file_id", "position"
    )
    return sorted_chunks.select("file_id", "validate_onlist_files", "text").mapInArrow(
        parse_partition, schema
    )


def expand_aliases(rows: DataFrame) -> DataFrame:
    """Repeat each ``read_specs`` row once per occurrence of its part, with its full path.

    An alias inside a part is joined to the aliases that refer to that part. Each iteration doubles
    the nesting depth it spans, until every alias starts at the document root. If the region count
    reaches ``COUNT_OVERFLOW``, only the first occurrence of each region is returned.
    """
    join_keys = ("file_id", "part")
    parent_exprs = ("file_id", "target AS part", "part AS above", "path AS prefix")
    aliases = rows.where("kind = 'alias'").select(*join_keys, "path", "target")
    while True:
        aliases, metrics = materialize_with_metrics(
            aliases.hint("rebalance"), scratch_table, inner="any(part > 0)"
        )
        if not metrics["inner"]:
            break
        nested_aliases = Lookup(aliases.where("part > 0"), *join_keys)
        reparented_aliases = nested_aliases.join(
            aliases.selectExpr(*parent_exprs), "above, prefix"
        ).selectExpr(
            "file_id", "above AS part", "concat(prefix, path) AS path", "target"
        )
        aliases = union_all(aliases.where("part = 0"), reparented_aliases)
    shared_rows = Lookup(rows.where("part > 0 AND kind <> 'alias'"), *join_keys)
    expanded_rows = shared_rows.join(aliases.selectExpr(*parent_exprs), "prefix")
    output_exprs = (
        "concat(prefix, path) AS path" if name == "path" else name
        for name in rows.columns
    )
    return union_all(rows.where("part = 0"), expanded_rows.selectExpr(*output_exprs))


def _held(value, max_length: int):
    if isinstance(value, dict):
        return {name: _held(item, max_length) for name, item in value.items()}
    if isinstance(value, list):
        return [_held(item, max_length) for item in value]
    if isinstance(value, str) and len(value) > max_length:
        return format_preview(
            value, len(value), md5(value.encode(), usedforsecurity=False).hexdigest()
        )
    return value


def _flatten_document(chunks: Iterable[str]) -> list[dict]:
    try:
        document = load_plain_yaml(chunks, _SPEC_KEYS)
        rows = _flatten_distinct_nodes(
            ("region", _get_typed_field(document, "library_spec", list) or []), 1
        )
    except ValueError as error:
        return [{"kind": "document", "problem": str(error)}]

    region_count = sum(row["times"] for row in rows if row["kind"] == "region")
    if region_count >= COUNT_OVERFLOW:
        first_by_target = {row.get("target"): row for row in reversed(rows)}
        rows = [
            row
            for row in rows
            if "target" not in row or first_by_target[row["target"]] is row
        ]
    summary = {
        "version": _format_value(document.get("seqspec_version")),
        "region_count": region_count,
    }
    try:
        if any(row.get("is_ill_typed") for row in rows):
            raise ValueError("sequence_type holds another kind of value than str")
        modalities = _get_typed_field(document, "modalities", list)
        modality_rows = _flatten_distinct_nodes(
            ("modality", modalities or []), len(rows) + 1
        )
        reads_node = "read", _get_typed_field(document, "sequence_spec", list) or []
        rows += modality_rows + _flatten_distinct_nodes(
            reads_node, len(rows) + len(modality_rows) + 1
        )
        summary["modality_count"] = None if modalities is None else len(modalities)
    except ValueError as error:
        summary["misfit"] = str(error)
    return [{"kind": "document", **summary}, *rows]


def _flatten_distinct_nodes(root: Node, first_part_id: int) -> list[dict]:
    """Return a row per distinct item under ``root``, plus an alias row per reference to a shared node."""
    in_degree, stack = Counter(), [root]
    while stack:
        for _, node in _get_children(stack.pop()):
            in_degree[id(node[1])] += 1
            stack += [node] * (in_degree[id(node[1])] == 1)
    shared_ids = (node_id for node_id, degree in in_degree.items() if degree > 1)
    part_ids = {
        node_id: part_id for part_id, node_id in enumerate(shared_ids, first_part_id)
    }

    rows = []
    occurrences = defaultdict(float)
    ready = [(root, 0, "", 1.0)]
    while ready:
        (kind, value), part_id, path, count = ready.pop()
        if not isinstance(value, list):
            rows.append(
                dict(
                    _PARSERS_BY_KIND[kind](value),
                    kind=kind,
                    part=part_id,
                    path=path,
                    times=count,
                )
            )
        for segment, node in _get_children((kind, value)):
            node_id, location = id(node[1]), (part_id, path + segment)
            occurrences[node_id], in_degree[node_id] = (
                occurrences[node_id] + count,
                in_degree[node_id] - 1,
            )
            if node_id in part_ids:
                rows.append(
                    dict(
                        kind="alias",
                        part=part_id,
                        path=path + segment,
                        target=part_ids[node_id],
                    )
                )
                location = part_ids[node_id], ""
            ready += [(node, *location, occurrences[node_id])] * (
                in_degree[node_id] == 0
            )
    return rows


def _get_children(node: Node) -> list[tuple[str, Node]]:
    """Return a node's children as (path segment, child) pairs."""
    kind, value = node
    if not isinstance(value, list):
        subregions = kind == "region" and _get_typed_field(value, "regions", list)
        return [("", (kind, subregions))] if subregions else []
    if any(isinstance(item, list) for item in value):
        raise ValueError(f"a list stands where a {kind} is sought")
    return [(f".{position}", (kind, item)) for position, item in enumerate(value, 1)]


def _region(region: dict) -> dict:
    sequence = _get_typed_field(region, "sequence", str)
    return {
        "id": _get_typed_field(region, "region_id", str),
        "sequence": sequence,
        "sequence_length": None if sequence is None else len(sequence),
        "min_len": _get_typed_field(region, "min_len", int),
        "max_len": _get_typed_field(region, "max_len", int),
        "onlist_filename": _get_typed_field(
            _get_typed_field(region, "onlist", dict) or {}, "filename", str
        ),
        "sequence_type": _format_value(region.get("sequence_type")),
        "is_ill_typed": not isinstance(region.get("sequence_type"), str | None),
    }


def _read(read) -> dict:
    filenames = [
        _get_typed_field(file, "filename", str)
        for file in _get_typed_field(read, "files", list) or []
    ]
    return {
        "id": _get_typed_field(read, "read_id", str),
        **{
            key: _get_typed_field(read, key, str)
            for key in ("modality", "primer_id", "strand")
        },
        **{key: _get_typed_field(read, key, int) for key in ("min_len", "max_len")},
        "filenames": list(dict.fromkeys(filenames)),
        "file_count": len(filenames),
    }


def _modality(item) -> dict:
    if not isinstance(item, str | None):
        raise ValueError("modalities lists another kind of value than str")
    return {"modality": item}


_PARSERS_BY_KIND = {"region": _region, "read": _read, "modality": _modality}


def _get_typed_field(mapping, key: str, expected_type: type):
    if not isinstance(mapping, dict):
        raise ValueError(f"something other than a mapping stands where {key} is sought")
    value = mapping.get(key)
    if not isinstance(value, expected_type | None):
        raise ValueError(
            f"{key} holds another kind of value than {expected_type.__name__}"
        )
    return value


def _format_value(value) -> str | None:
    """Format a value for display in a message."""
    if isinstance(value, list | dict):
        return f"a {type(value).__name__}"
    return (
        value.written
        if isinstance(value, Other)
        else None if value is None else str(value)
    )
