"""Read stored objects on the executors.

An objects table has an object_path and either object_bytes (the full content) or the
location and listed_size of a file. Files are streamed, so they can be of any size.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import cached_property
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandgate.functions.sql import exprs
from strandgate.runtime import (
    get_max_value_bytes,
    materialize_with_metrics,
    get_chunk_characters,
    scratch_table,
    get_task_bytes,
)
from strandgate.scaling.joins import Lookup, total_bytes, union_all
from strandgate.sources.bam import iter_coordinate_runs, iter_range_coordinate_runs
from strandgate.sources.filesets import split_lines
from strandgate.sources.folder import repartition_by_size
from strandgate.sources.listing import FileSystemCache
from strandgate.sources.ranges import (
    RANGE_SCHEMA,
    BOUNDARY_SCHEMA,
    RangeLineReader,
    read_from_range,
    find_failed_splits,
    should_split,
    split_into_ranges,
)
from strandgate.sources.reads import READ_STATS_SCHEMA, read_runs
from strandgate.sources.streams import ObjectReader, line_runs

CHECKSUM_COLUMNS = ("file_size", "calculated_md5sum", "gzip_state", "content_md5sum")
_CHECKSUMS = "file_size BIGINT, calculated_md5sum STRING, gzip_state STRING, content_md5sum STRING"
_UNPACKED = f"""purpose STRING, {_CHECKSUMS}, decode_error STRING, first_no BIGINT, text STRING,
    tally {READ_STATS_SCHEMA}, ref_ids ARRAY<INT>, positions ARRAY<INT>, left_out INT, chars_before BIGINT,
    is_last BOOLEAN, line_start STRING, range {RANGE_SCHEMA}, seam {BOUNDARY_SCHEMA}"""
_KEY = ("object_path", "purpose")
_SUMMARY = (*_KEY, *CHECKSUM_COLUMNS, "decode_error")
_RUN = (*_KEY, "first_no", "text", "tally", "ref_ids", "positions", "left_out")
_PIECE = (*_KEY, "first_no AS line_no", "chars_before", "text", "is_last", "line_start")
_LINE_DECODERS = {"text": line_runs, "fastq": read_runs}
_PART = """CASE WHEN file_size IS NOT NULL THEN 'summaries' WHEN range IS NOT NULL THEN 'ranges'
    WHEN seam IS NOT NULL THEN 'seams' WHEN chars_before IS NOT NULL THEN 'pieces'
    ELSE purpose END"""

_BATCH_WEIGHT = 4 << 20


def scan_objects(
    objects: DataFrame,
    read: Callable[..., Iterator[dict]],
    added: str,
    using: Sequence[str] = (),
) -> DataFrame:
    """Flat-map each object to the rows yielded by ``read(stream, *using)``.

    ``added`` is the DDL schema of the new columns; the object's other columns are copied to each row.
    Rows are emitted in small batches, so a large object is never fully decompressed in memory.
    Files deleted since they were listed are skipped.
    """
    source_col = "location" if "location" in objects.columns else "object_bytes"
    if source_col == "location":
        objects = repartition_by_size(objects)
    passthrough_fields = [field for field in objects.schema if field.name != source_col]
    passthrough_cols = [field.name for field in passthrough_fields]
    added_schema = StructType.fromDDL(added)
    arrow_schema = to_arrow_schema(added_schema)

    def to_batch(batch: pa.RecordBatch, rows: list[dict]) -> pa.RecordBatch:
        passthrough = batch.select(passthrough_cols).take(
            [row["origin"] for row in rows]
        )
        added_batch = pa.RecordBatch.from_pylist(rows, arrow_schema)
        return pa.record_batch(
            passthrough.columns + added_batch.columns,
            passthrough_cols + arrow_schema.names,
        )

    def iter_rows(batch: pa.RecordBatch, open_object: Callable) -> Iterator[dict]:
        arg_columns = [batch[name].to_pylist() for name in using]
        for index, value in enumerate(batch[source_col]):
            try:
                handle = open_object(value.as_py())
            except FileNotFoundError:
                continue
            with handle as stream:
                for row in read(stream, *(column[index] for column in arg_columns)):
                    yield row | {"origin": index}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_object = FileSystemCache().open if source_col == "location" else io.BytesIO
        for batch in batches:
            for rows in batch_by_size(iter_rows(batch, open_object)):
                yield to_batch(batch, rows)

    return objects.mapInArrow(
        scan_partition, StructType(passthrough_fields + added_schema.fields)
    )


def batch_by_size(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Group rows into batches of a few megabytes each."""
    batch, estimated_bytes = [], 0
    for row in rows:
        batch.append(row)
        estimated_bytes += 64 + sum(
            len(v) for v in row.values() if isinstance(v, str | bytes | list)
        )
        if estimated_bytes >= _BATCH_WEIGHT:
            yield batch
            batch, estimated_bytes = [], 0
    if batch:
        yield batch


def checksums(objects: DataFrame) -> DataFrame:
    """Compute each object's size, MD5, gzip state and the MD5 of its decompressed content.

    gzip_state is detected from the content, never the file name: 'plain', 'ok' (complete members
    with optional trailing zero padding) or 'broken'. Only 'ok' objects have a content_md5sum.
    """
    return scan_objects(
        objects, lambda stream: [ObjectReader(stream).finish()], _CHECKSUMS
    )


@dataclass(frozen=True)
class UnpackResult:
    """The result of one pass over the objects, keyed by object_path and purpose.

    ``summaries`` holds the checksums and any decode_error. ``runs`` holds the decoded content except
    for long lines, which are chunked in ``pieces``; ``in_pieces`` lists the purposes that have chunks.
    Corruption is only detected when reached, so both tables include the start of corrupt objects.
    """

    summaries: Lookup
    runs: DataFrame
    pieces: DataFrame
    in_pieces: list[str]

    def whole_lines(self) -> DataFrame:
        """Return object_path, line_no and line_text for every line, with null text if it is oversized."""
        lines = split_lines(self.runs.select("object_path", "first_no", "text"))
        if not self.in_pieces:
            return lines
        text_expr = (
            "array_join(sort_array(collect_list(struct(chars_before, text))).text, '')"
        )
        chunks_by_line = self._unheld.join(self.pieces, "chars_before", "anti").groupBy(
            self._unheld.keys
        )
        return union_all(
            lines,
            chunks_by_line.agg(*exprs(f"{text_expr} AS line_text")),
            self._unheld.table,
        )

    def unheld_pieces(self) -> DataFrame:
        """Return the chunks of lines that exceed the maximum value size."""
        chunks = self.pieces.select("object_path", "line_no", "chars_before", "text")
        return (
            self._unheld.join(chunks, "chars_before", "semi")
            if self.in_pieces
            else chunks
        )

    @cached_property
    def _unheld(self) -> Lookup:
        key_cols = ["object_path", "line_no"]
        max_bytes = get_max_value_bytes(self.pieces.sparkSession)
        line_sizes = self.pieces.groupBy(key_cols).agg(
            *exprs("sum(octet_length(text)) AS size")
        )
        return Lookup.computed(
            line_sizes.where(f"size > {max_bytes}").select(key_cols), *key_cols
        )


def unpack(objects: DataFrame, decoders: Mapping[str, str]) -> UnpackResult:
    """Checksum each object once, and decode it for each of its ``purposes``.

    ``decoders`` maps a purpose to 'text', 'fastq' or 'bam'; other purposes only get checksums.
    The result is written once, partitioned by purpose, so each check reads only its own partition
    and a very large object is spread over as many tasks as it needs.

    Large splittable files are decoded in byte ranges, one task per range. If a range fails or the
    range boundaries don't line up, the file is decoded again without splitting.
    """
    spark = objects.sparkSession
    decoder = _ObjectDecoder(decoders, get_chunk_characters(spark))
    if "location" not in objects.columns:
        return _DecodePass(objects, decoder.of_object).unpacked()
    stored_bytes = objects.selectExpr("nvl(sum(listed_size), 0)").first()[0]
    bytes_per_core = stored_bytes / spark.sparkContext.defaultParallelism
    splitting_decoder = replace(
        decoder, share=get_task_bytes(spark), bytes_per_core=bytes_per_core
    )
    object_pass = _DecodePass(objects, splitting_decoder.of_object)
    if not object_pass.range_count:
        return object_pass.unpacked()

    ranges = object_pass.part("ranges").selectExpr(
        "object_path", "struct(purpose, range.*) AS purposes"
    )
    ranges = ranges.join(objects.select("object_path", "location"), "object_path")
    range_pass = _DecodePass(
        ranges.selectExpr("*", f"{get_task_bytes(spark)}L AS listed_size"),
        decoder.of_range,
    )
    failed = Lookup.computed(
        find_failed_splits(object_pass.part("ranges"), range_pass.part("seams"), _KEY),
        *_KEY,
    )
    results = [
        object_pass.unpacked(without=failed),
        range_pass.unpacked(without=failed),
    ]
    if not failed.is_empty:
        retry_objects = failed.table.selectExpr(
            "object_path", "array(purpose) AS purposes"
        )
        retry_objects = retry_objects.join(objects.drop("purposes"), "object_path")
        results.append(_DecodePass(retry_objects, decoder.of_object).unpacked())
    summaries = union_all(*(result.summaries.table for result in results))
    return UnpackResult(
        Lookup(summaries, *_KEY, size=sum(result.summaries.size for result in results)),
        union_all(*(result.runs for result in results)),
        union_all(*(result.pieces for result in results)),
        [purpose for result in results for purpose in result.in_pieces],
    )


def unpack_as(objects: DataFrame, decoder: str) -> UnpackResult:
    """Run ``unpack`` with the same decoder for every object."""
    return unpack(
        objects.selectExpr("*", f"array('{decoder}') AS purposes"), {decoder: decoder}
    )


class _DecodePass:
    """The materialized output of ``decode(stream, purposes)`` over objects, partitioned by row type."""

    def __init__(self, objects: DataFrame, decode: Callable[..., Iterator[dict]]):
        decoded = scan_objects(objects, decode, _UNPACKED, using=["purposes"]).drop(
            "purposes"
        )
        self._table, self._seen = materialize_with_metrics(
            decoded.selectExpr("*", f"{_PART} AS part"),
            lambda df: scratch_table(df, "part"),
            summary_bytes=total_bytes(decoded.select(*_SUMMARY), "part = 'summaries'"),
            in_pieces="collect_set(IF(part = 'pieces', purpose, NULL))",
            ranges="count(range)",
        )
        self.range_count = self._seen["ranges"]

    def part(self, name: str) -> DataFrame:
        return self._table.where(f"part = '{name}'")

    def unpacked(self, without: Lookup | None = None) -> UnpackResult:
        runs = self._table.where(
            "part NOT IN ('summaries', 'pieces', 'ranges', 'seams')"
        )
        tables = (
            self.part("summaries"),
            runs.withColumn("purpose", runs.part),
            self.part("pieces"),
        )
        if without and not without.is_empty:
            tables = (without.join(table, "first_no", "anti") for table in tables)
        summaries, runs, chunks = tables
        return UnpackResult(
            Lookup(
                summaries.select(*_SUMMARY), *_KEY, size=self._seen["summary_bytes"]
            ),
            runs.select(*_RUN),
            chunks.selectExpr(*_PIECE),
            self._seen["in_pieces"],
        )


@dataclass(frozen=True)
class _ObjectDecoder:
    """Decoder that chunks lines at ``longest`` characters and splits large files every ``share`` bytes."""

    decoders: Mapping[str, str]
    longest: int
    share: float = math.inf
    bytes_per_core: float = math.inf

    def of_object(self, stream: BinaryIO, purposes: list[str]) -> Iterator[dict]:
        checksum_fields = None
        use_ranges = should_split(stream, self.share, self.bytes_per_core)
        for purpose in purposes:
            stream.seek(0)
            reader = ObjectReader(stream, is_hashing=checksum_fields is None)
            decode_error = None
            try:
                for row in self._rows(reader, self.decoders.get(purpose), use_ranges):
                    yield {"purpose": purpose, **row}
            except ValueError as error:
                decode_error = str(error)
            checksum_fields = checksum_fields or reader.finish()
            yield {"purpose": purpose, "decode_error": decode_error, **checksum_fields}

    def of_range(self, stream: BinaryIO, place: dict) -> Iterator[dict]:
        # A failed range emits no boundary row, which is how find_failed_splits detects it.
        with suppress(ValueError):
            for row in self._rows_of_range(read_from_range(stream, place), place):
                yield {"purpose": place["purpose"], **row}

    def _rows(
        self, reader: ObjectReader, decoder: str | None, use_ranges: bool
    ) -> Iterable[dict]:
        if decoder and use_ranges:
            return (
                {"range": byte_range}
                for byte_range in split_into_ranges(reader, self.share)
            )
        if decoder == "bam":
            return iter_coordinate_runs(reader.content)
        return _LINE_DECODERS[decoder](reader.content, self.longest) if decoder else ()

    def _rows_of_range(self, content: Iterator[bytes], place: dict) -> Iterator[dict]:
        decoder = self.decoders[place["purpose"]]
        range_start = place["content_at"]
        if decoder == "bam":
            start_offset, end_offset = yield from iter_range_coordinate_runs(
                content, range_start, place["length"]
            )
        else:
            lines = RangeLineReader(content, place)
            yield from _LINE_DECODERS[decoder](lines, self.longest, lines.first_no)
            start_offset, end_offset = lines.first, lines.end
        yield {
            "seam": (range_start, range_start + start_offset, range_start + end_offset)
        }


def explode_alignment_runs(runs: DataFrame) -> DataFrame:
    """Explode BAM runs into (file_id, record_no, ref_id, pos) rows, each representing stands_for records."""
    return runs.selectExpr(
        "*", "posexplode(ref_ids) AS (records_before, ref_id)"
    ).selectExpr(
        "file_id",
        "first_no + records_before + IF(records_before = 0, 0, left_out) AS record_no",
        "ref_id",
        "bigint(positions[records_before]) AS pos",
        "IF(records_before = 0, 1 + left_out, 1) AS stands_for",
    )
