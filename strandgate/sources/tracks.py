"""Parser for the bigBed and bigWig container format (Kent et al., Bioinformatics 26, 2010).

One task lists a file's chromosomes and extracts its data blocks. The blocks are independent, so
any task can decode them.
"""

import io
import re
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandgate.sources.objects import scan_objects

# Magic numbers for the two file types, the chromosome tree and the block index.
BIGBED_MAGIC = 0x8789F2EB
BIGWIG_MAGIC = 0x888FFC26
CHROM_TREE_MAGIC = 0x78CA8C91
INDEX_MAGIC = 0x2468ACE0

_PARTS_SCHEMA = """part STRING, problem STRING, chrom_id BIGINT, chrom STRING, declared_size BIGINT,
    block_no BIGINT, block BINARY, byte_order STRING, unpacked_limit BIGINT"""
_DECODED_BLOCK_SCHEMA = """file_id BIGINT, block_no BIGINT, problem STRING, chrom_ids ARRAY<BIGINT>,
    starts ARRAY<BIGINT>, ends ARRAY<BIGINT>, rests ARRAY<STRING>, signals ARRAY<DOUBLE>"""

# A bigBed record: 12 bytes for chromosome ID, start and end, then a null-terminated string.
_BED_RECORD = re.compile(rb"(.{12})([^\0]*+)(?:\0|\Z)", re.DOTALL)
_SECTION_HEADER_BYTES = 24


def track_parts(objects: DataFrame) -> DataFrame:
    """Return one row per ``part``: each 'chrom', each 'block', and the 'file' with any ``problem``."""
    return scan_objects(objects, _parts, _PARTS_SCHEMA, using=["file_format"])


def _parts(stream: BinaryIO, file_format: str) -> Iterator[dict]:
    error_message = None
    try:
        yield from _TrackReader(stream, file_format).parts()
    except ValueError as error:
        error_message = str(error)
    yield {"part": "file", "problem": error_message}


class _TrackReader:
    def __init__(self, stream: BinaryIO, file_format: str):
        magic = BIGWIG_MAGIC if file_format == "bigWig" else BIGBED_MAGIC
        byte_orders = {struct.pack(f"{order}I", magic): order for order in "<>"}
        self._order = byte_orders.get(signature := stream.read(4))
        if self._order is None:
            raise ValueError(f"the {file_format} signature is missing")
        self._stream = stream
        self._size = stream.seek(0, io.SEEK_END)
        if self._bytes(self._size - 4, 4) != signature:
            raise ValueError(f"the file does not end in the {file_format} signature")

    def parts(self) -> Iterator[dict]:
        chrom_tree_offset, index_offset, max_uncompressed_size = self._fields(
            0, "8xQ8xQ20xI8x"
        )
        magic, name_size = self._fields(chrom_tree_offset, "I4xI")
        if magic != CHROM_TREE_MAGIC or self._fields(index_offset, "I") != (
            INDEX_MAGIC,
        ):
            raise ValueError("the chromosome tree or the index is missing")
        for name, chrom_id, size in self._leaves(
            chrom_tree_offset + 32, f"{name_size}s", "II"
        ):
            chrom = name.rstrip(b"\0").decode(errors="replace")
            yield {
                "part": "chrom",
                "chrom_id": chrom_id,
                "chrom": chrom,
                "declared_size": size,
            }
        blocks_by_offset = sorted(self._leaves(index_offset + 48, "16x", "QQ"))
        for block_no, (offset, size) in enumerate(blocks_by_offset):
            yield {
                "part": "block",
                "block_no": block_no,
                "block": self._bytes(offset, size),
                "byte_order": self._order,
                "unpacked_limit": max_uncompressed_size,
            }

    def _leaves(
        self, root_offset: int, key_format: str, value_format: str
    ) -> Iterator[tuple]:
        """Yield a tree's leaf items in order, unpacked with the given ``struct`` formats."""
        stack, visited = [root_offset], set()
        while stack:
            node_offset = stack.pop()
            if node_offset in visited:
                raise ValueError("a tree runs in a circle")
            visited.add(node_offset)
            is_leaf, count = self._fields(node_offset, "BxH")
            item_format = self._order + key_format + (value_format if is_leaf else "Q")
            items = struct.iter_unpack(
                item_format,
                self._bytes(node_offset + 4, count * struct.calcsize(item_format)),
            )
            if is_leaf:
                yield from items
            else:
                stack += reversed([child_offset for *_, child_offset in items])

    def _fields(self, offset: int, struct_format: str) -> tuple:
        struct_format = self._order + struct_format
        return struct.unpack(
            struct_format, self._bytes(offset, struct.calcsize(struct_format))
        )

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset + size > self._size:
            raise ValueError("a section lies beyond the end of the file")
        self._stream.seek(offset)
        return self._stream.read(size)


def decode_blocks(blocks: DataFrame) -> DataFrame:
    """Decode each block's records into parallel arrays, or report the error in ``problem``.

    bigBed blocks store each record's extra fields in ``rests``; bigWig blocks populate ``signals``.
    """
    schema = StructType.fromDDL(_DECODED_BLOCK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                decoded = [
                    _decode_block(block) for block in batch.slice(start, 64).to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(decoded, arrow_schema)

    input_columns = (
        "file_id",
        "file_format",
        "block_no",
        "block",
        "byte_order",
        "unpacked_limit",
    )
    return blocks.select(*input_columns).mapInArrow(decode_batches, schema)


def _decode_block(block: dict) -> dict:
    content = block["block"]
    try:
        if block["unpacked_limit"]:
            decompressor = zlib.decompressobj()
            content = decompressor.decompress(content, block["unpacked_limit"] + 1)
            if not decompressor.eof:
                raise ValueError("it is cut short or larger than declared")
        parse_columns = (
            _parse_signal_columns
            if block["file_format"] == "bigWig"
            else _parse_bed_columns
        )
        return {**block, **parse_columns(content, block["byte_order"])}
    except (ValueError, struct.error, zlib.error) as error:
        return {
            **block,
            "problem": f"data block {block['block_no'] + 1} is damaged: {error}",
        }


def _parse_bed_columns(content: bytes, order: str) -> dict:
    parts = _BED_RECORD.split(content)
    coordinate_bytes = b"".join(parts[1::3])
    extra_bytes = b"\0".join([*parts[2::3], b""])
    if len(coordinate_bytes) + len(extra_bytes) != len(content):
        raise ValueError("its last record is cut short")
    chrom_ids, starts, ends = (
        np.frombuffer(coordinate_bytes, f"{order}u4").reshape(-1, 3).T.astype(np.int64)
    )
    extra_fields = extra_bytes.decode(errors="replace").split("\0")[:-1]
    return {
        "chrom_ids": chrom_ids,
        "starts": starts,
        "ends": ends,
        "rests": extra_fields,
    }


def _parse_signal_columns(content: bytes, order: str) -> dict:
    chrom_id, section_start, step, span, section_type, count = struct.unpack_from(
        f"{order}II4xIIBxH", content
    )
    # Items hold start, end and value (type 1), start and value (type 2), or only a value (type 3).
    fields_per_item = 4 - section_type
    if (
        section_type not in (1, 2, 3)
        or len(content) != _SECTION_HEADER_BYTES + 4 * fields_per_item * count
    ):
        raise ValueError("its header does not describe its items")
    items = np.frombuffer(content, f"{order}u4", offset=_SECTION_HEADER_BYTES).reshape(
        -1, fields_per_item
    )
    starts = (
        section_start + step * np.arange(count)
        if section_type == 3
        else items[:, 0].astype(np.int64)
    )
    return {
        "chrom_ids": np.full(count, chrom_id),
        "starts": starts,
        "ends": items[:, 1].astype(np.int64) if section_type == 1 else starts + span,
        "signals": items.view(f"{order}f4")[:, -1].astype(np.float64),
    }
