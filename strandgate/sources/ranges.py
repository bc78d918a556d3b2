"""Split large files into byte ranges that separate tasks can validate.

A plain file can be split anywhere, and a gzip file at any member and at some of the blocks within
a member. The sequential pass required for the MD5 records these split points without parsing records.
Each range owns the records that start in it and reports their start and end offsets, so that range
boundaries can be verified. Its content must match the checksum from the first pass.
"""

import io
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import DataFrame

from strandgate.functions.sql import exprs
from strandgate.scaling.joins import union_all
from strandgate.sources.streams import GZIP_MAGIC, PIECE_BYTES, ObjectReader

RANGE_SCHEMA = """STRUCT<stored_at: BIGINT, is_packed: BOOLEAN, content_at: BIGINT, length: BIGINT,
    line_ends_before: BIGINT, crc: BIGINT, window: BINARY>"""
BOUNDARY_SCHEMA = "STRUCT<content_at: BIGINT, first: BIGINT, end: BIGINT>"


def should_split(stream: BinaryIO, split_bytes: float, bytes_per_core: float) -> bool:
    """Return whether a file exceeds twice the split size and is uncompressed, BGZF or a straggler.

    Splitting decompresses a file a second time, so regular gzip, the bulk of an archive, is split
    only if it exceeds ``bytes_per_core`` and would leave the other cores waiting.
    """
    size = stream.seek(0, io.SEEK_END)
    if size <= 2 * split_bytes:
        return False
    stream.seek(0)
    header = stream.read(14)
    return (
        size > bytes_per_core
        or not header.startswith(GZIP_MAGIC)
        or header.endswith(b"BC")
    )


def split_into_ranges(reader: ObjectReader, split_bytes: float) -> Iterator[dict]:
    """Split an object's content into ranges of about ``split_bytes`` stored bytes."""
    range_start = {
        "stored_at": 0,
        "window": None,
        "content_at": 0,
        "line_ends_before": 0,
    }
    length = newline_count = crc = 0
    reader.enter_after = split_bytes
    for chunk in reader.content:
        if (reader.entry_point or 0) >= reader.enter_after and length:
            yield {
                **range_start,
                "is_packed": reader.is_packed,
                "length": length,
                "crc": crc,
            }
            range_start = {
                "stored_at": reader.entry_point,
                "window": reader.entry_window,
                "content_at": range_start["content_at"] + length,
                "line_ends_before": newline_count,
            }
            reader.enter_after, length, crc = reader.entry_point + split_bytes, 0, 0
        length = length + len(chunk)
        crc = zlib.crc32(chunk, crc)
        newline_count += chunk.count(b"\n")
    yield {**range_start, "is_packed": reader.is_packed, "length": length, "crc": crc}


def read_from_range(stream: BinaryIO, place: dict) -> Iterator[bytes]:
    """Yield the content from the start of the range ``place`` to the end of the file.

    Raises ValueError instead of yielding the range's last chunk if its content changed since the split.
    """
    stream.seek(place["stored_at"])
    if place["is_packed"]:
        content = ObjectReader(stream, is_hashing=False, window=place["window"]).content
    else:
        content = iter(lambda: stream.read(PIECE_BYTES), b"")
    remaining, crc = place["length"], 0
    while remaining > 0:
        chunk = next(content, b"")
        remaining, crc = remaining - len(chunk), zlib.crc32(chunk[:remaining], crc)
        if not chunk or (remaining <= 0 and crc != place["crc"]):
            raise ValueError("the range has other content than it had when it was cut")
        yield chunk
    yield from content


class RangeLineReader:
    """Reader for the lines that follow each newline in a range. The first range also reads line 1.

    After iteration, ``first`` and ``end`` hold their start and end offsets relative to the range start.
    """

    def __init__(self, content: Iterable[bytes], place: dict):
        self._content = content
        self._length = place["length"]
        self._has_begun = place["content_at"] == 0
        self.first_no = 1 if self._has_begun else place["line_ends_before"] + 2
        self.first = self.end = 0

    def __iter__(self) -> Iterator[bytes]:
        for chunk in self._content:
            stop = chunk.find(b"\n", max(self._length - self.end, 0)) + 1
            chunk, start = chunk[: stop or None], 0
            if not self._has_begun:
                self._has_begun = b"\n" in chunk
                start = chunk.find(b"\n") + 1 or len(chunk)
                self.first += start
            self.end += len(chunk)
            yield chunk[start:]
            if stop:
                return


def find_failed_splits(
    ranges: DataFrame, boundaries: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys of files in which a range failed or didn't start where the previous one ended."""
    window_spec = f"PARTITION BY {', '.join(key_cols)} ORDER BY seam.content_at"
    checks = boundaries.selectExpr(
        *key_cols, f"seam.first = lag(seam.end, 1, 0) OVER ({window_spec}) AS fits"
    )
    grouped = union_all(checks, ranges.select(*key_cols, "range")).groupBy(*key_cols)
    return (
        grouped.agg(*exprs("count_if(fits) < count(range) AS fails"))
        .where("fails")
        .select(*key_cols)
    )
