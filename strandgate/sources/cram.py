"""Parse CRAM 3 containers, verifying checksums and extracting reference sequences and slices.

Records are not decoded. Each slice header provides the start position and record count. Record
reference IDs and positions are passed through when they are stored as plain integers.
"""

import bz2
import io
import lzma
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import count, pairwise
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame

from strandgate.sources.objects import scan_objects

_SIGNATURE = b"CRAM\x03"
_DEFINITION_BYTES = 26
_SLICE_HEADER, _EXTERNAL_DATA = 2, 4
_EXTERNAL_CODE, _HUFFMAN_CODE = 1, 3
# Sizes of the fixed-width values in a container's preservation map; the rest are length-prefixed.
_PRESERVATION_VALUE_BYTES = {b"RN": 1, b"AP": 1, b"RR": 1, b"SM": 5}
# Sentinel start position that identifies the empty EOF container.
_EOF_MARKER = 4542278
# Block decompressors, indexed by compression method ID.
_DECOMPRESSORS = (
    bytes,
    lambda data: zlib.decompress(data, 31),
    bz2.decompress,
    lzma.decompress,
)

_PARTS_SCHEMA = """part STRING, problem STRING, ref_id INT, chrom STRING, target_length STRING,
    target_md5 STRING, record_no BIGINT, pos BIGINT, records BIGINT, has_steps BOOLEAN,
    positions BINARY, ref_ids BINARY"""


def cram_parts(objects: DataFrame) -> DataFrame:
    """Return a row per ``part``: each 'target' and 'slice', and the 'file' with any ``problem``."""
    return scan_objects(objects, _parts, _PARTS_SCHEMA)


class _Block(NamedTuple):
    method: int
    content_type: int
    content_id: int
    content: bytes

    def unpacked(self) -> bytes:
        try:
            return _DECOMPRESSORS[self.method](self.content)
        except (IndexError, OSError, zlib.error, lzma.LZMAError) as error:
            raise ValueError("a block cannot be unpacked") from error


class _FieldReader:
    """Reads CRAM fields from a stream while maintaining a running CRC32."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.left = stream.seek(0, io.SEEK_END)
        stream.seek(0)
        self.crc = 0

    def take(self, size: int) -> bytes:
        if not 0 <= size <= self.left:
            raise ValueError("the file is cut short")
        data = self._stream.read(size)
        self.left -= size
        self.crc = zlib.crc32(data, self.crc)
        return data

    def number(self, max_bytes: int = 5) -> int:
        """Read an ITF-8 integer (LTF-8 if ``max_bytes`` is 9). Leading 1 bits count extra bytes."""
        (first_byte,) = self.take(1)
        extra_bytes = min(8 - (first_byte ^ 0xFF).bit_length(), max_bytes - 1)
        low_bits = int.from_bytes(self.take(extra_bytes))
        if max_bytes == 5 and extra_bytes == 4:
            value = (first_byte & 0x0F) << 28 | low_bits >> 8 << 4 | low_bits & 0x0F
            return value - (value >> 31 << 32)
        return (first_byte & 0x7F >> extra_bytes) << 8 * extra_bytes | low_bits

    def verify(self, section_name: str) -> None:
        """Validate the running checksum against the next four bytes, then reset it."""
        if self.crc != int.from_bytes(self.take(4), "little"):
            raise ValueError(f"the checksum of a {section_name} is wrong")
        self.crc = 0

    def block(self) -> _Block:
        method, content_type = self.take(2)
        content_id = self.number()
        size = self.number()
        _ = self.number()
        content = self.take(size)
        self.verify("block")
        return _Block(method, content_type, content_id, content)

    def keys(self) -> Iterator[bytes]:
        """Iterate over a map's keys. The caller must read each value before advancing."""
        _, num_entries = self.number(), self.number()
        return (self.take(2) for _ in range(num_entries))


def _parts(stream: BinaryIO) -> Iterator[dict]:
    error_message = None
    try:
        yield from _iter_containers(_FieldReader(stream))
    except ValueError as error:
        error_message = str(error)
    yield {"part": "file", "problem": error_message}


def _iter_containers(fields: _FieldReader) -> Iterator[dict]:
    if not fields.take(_DEFINITION_BYTES).startswith(_SIGNATURE):
        raise ValueError("the signature of CRAM version 3 is missing")
    slice_numbers = count(1)
    for container_no in count():
        fields.crc = 0
        size = int.from_bytes(fields.take(4), "little")
        _, start, _, num_records = (fields.number() for _ in range(4))
        _, _, _, num_landmarks = (fields.number(width) for width in (9, 9, 5, 5))
        for _ in range(num_landmarks):
            fields.number()
        fields.verify("container")
        bytes_after_container = fields.left - size
        if container_no == 0:
            yield from _targets(fields.block().unpacked())
            fields.take(fields.left - bytes_after_container)
        blocks = []
        while fields.left > bytes_after_container:
            blocks.append(fields.block())
        yield from (
            {"record_no": next(slice_numbers), **row} for row in _iter_slices(blocks)
        )
        if fields.left != bytes_after_container:
            raise ValueError("a block reaches beyond its container")
        if not fields.left and start == _EOF_MARKER and not num_records:
            return


def _iter_slices(blocks: list[_Block]) -> Iterator[dict]:
    header_indices = [
        i for i, block in enumerate(blocks) if block.content_type == _SLICE_HEADER
    ]
    for start, end in pairwise([*header_indices, len(blocks)]):
        header = _FieldReader(io.BytesIO(blocks[start].unpacked()))
        ref_id, pos, _, num_records = (header.number() for _ in range(4))
        row = {"part": "slice", "ref_id": ref_id, "pos": pos, "records": num_records}
        with suppress(ValueError):
            row |= _extract_coordinate_series(
                _FieldReader(io.BytesIO(blocks[0].unpacked())), blocks[start:end]
            )
        yield row


def _extract_coordinate_series(reader: _FieldReader, blocks: list[_Block]) -> dict:
    """Extract a slice's positions and ref_ids as ITF-8: one per record, or a single constant."""
    preservation_map = {
        key: reader.take(_PRESERVATION_VALUE_BYTES.get(key) or reader.number())
        for key in reader.keys()
    }
    encodings = {
        key: (reader.number(), reader.take(reader.number())) for key in reader.keys()
    }
    external_blocks = {
        block.content_id: block
        for block in blocks
        if block.content_type == _EXTERNAL_DATA
    }
    series = {"has_steps": preservation_map.get(b"AP") != b"\0"}
    for name, key in (("positions", b"AP"), ("ref_ids", b"RI")):
        codec_id, params = encodings.get(key, (None, b""))
        if codec_id == _HUFFMAN_CODE and params.startswith(b"\1"):
            series[name] = params[1:-2]
        elif (
            codec_id == _EXTERNAL_CODE
            and list(encodings.values()).count((codec_id, params)) == 1
        ):
            block = external_blocks.get(_FieldReader(io.BytesIO(params)).number())
            series[name] = block and block.unpacked()
    return series


def _targets(header: bytes) -> Iterator[dict]:
    text = header[4:][: int.from_bytes(header[:4], "little")].decode(errors="replace")
    sq_lines = [line for line in text.splitlines() if line.startswith("@SQ\t")]
    if not sq_lines:
        raise ValueError("the header names no targets")
    for ref_id, line in enumerate(sq_lines):
        tags = {field[:2]: field[3:] for field in line.split("\t")}
        yield {
            "part": "target",
            "ref_id": ref_id,
            "chrom": tags.get("SN", ""),
            "target_length": tags.get("LN"),
            "target_md5": tags.get("M5"),
        }
