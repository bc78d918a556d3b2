"""Parse record coordinates from decompressed BAM data."""

import math
import struct
from collections.abc import Generator, Iterable, Iterator

import numpy as np

_MAGIC = b"BAM\x01"
_INT_BYTES = 4
_MIN_RECORD_BYTES = 32
_RECORDS_PER_RUN = 16384
# A record's fixed-length fields, and how many bytes of a range to scan for its first record.
_FIXED_FIELDS = np.dtype(
    {
        "names": "size ref_id pos name_size cigar_size bases mate_ref_id mate_pos".split(),
        "formats": "<i4 <i4 <i4 u1 <u2 <u4 <i4 <i4".split(),
        "offsets": [0, 4, 8, 12, 16, 20, 24, 28],
    }
)
_RECORD_SEARCH_BYTES = 2 << 20


class _Cursor:
    """Reads fields from a stream of byte chunks, loading one chunk at a time."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = iter(chunks)
        self.buffer = b""
        self.at = self.passed = 0

    def has(self, size: int) -> bool:
        """Buffer the next ``size`` bytes or return False at EOF; ``at`` may be past the buffer."""
        while self.at + size > len(self.buffer):
            chunk = next(self._pieces, None)
            if chunk is None:
                return False
            consumed = min(self.at, len(self.buffer))
            self.buffer = self.buffer[consumed:] + chunk
            self.at, self.passed = self.at - consumed, self.passed + consumed
        return True

    def length(self) -> int:
        """Read a length or count."""
        if not self.has(_INT_BYTES):
            raise ValueError("the header is cut short")
        (value,) = struct.unpack_from("<i", self.buffer, self.at)
        if value < 0:
            raise ValueError("the header holds a negative length")
        self.at += _INT_BYTES
        return value

    def skip(self, size: int) -> None:
        """Advance by ``size`` bytes without loading them."""
        self.at += size


def iter_coordinate_runs(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Yield runs of (ref_id, pos), each with the number of its first record.

    A sorted run keeps only its first and last records; ``left_out`` counts those omitted.
    Raises ValueError if the data is not valid BAM or declares no reference sequences.
    """
    cursor = _Cursor(chunks)
    _skip_header(cursor)
    yield from _runs(cursor, 1, math.inf)


def iter_range_coordinate_runs(
    chunks: Iterable[bytes], start: int, length: int
) -> Generator[dict, None, tuple[int, int]]:
    """Like ``iter_coordinate_runs``, but for the records that start within a byte range.

    Returns the start and end offsets of those records. After the first range, the start offset is
    found heuristically and must be verified against the previous range's end offset. Records are
    numbered in order, but with gaps between ranges.
    """
    cursor = _Cursor(chunks)
    (_seek_record_start if start else _skip_header)(cursor)
    first_offset = cursor.at if start else 0
    yield from _runs(cursor, start + 1, length)
    return first_offset, cursor.passed + cursor.at


def _seek_record_start(cursor: _Cursor) -> None:
    """Seek to the first offset that starts a chain of plausible records."""
    reached_eof = not cursor.has(_RECORD_SEARCH_BYTES)
    size = len(cursor.buffer)
    num_offsets = max(size - _FIXED_FIELDS.itemsize, 0)
    fields = np.ndarray(
        num_offsets, _FIXED_FIELDS, cursor.buffer + bytes(_MIN_RECORD_BYTES), strides=1
    )
    min_size = (
        fields["name_size"]
        + 4.0 * fields["cigar_size"]
        + 1.5 * fields["bases"]
        + _MIN_RECORD_BYTES
    )
    is_plausible = (fields["name_size"] > 0) & (fields["size"] >= min_size)
    for field_name in ("ref_id", "pos", "mate_ref_id", "mate_pos"):
        is_plausible &= fields[field_name] >= -1
    starts = np.flatnonzero(is_plausible)
    data = np.frombuffer(cursor.buffer, np.uint8)
    name_ends = starts + _INT_BYTES + _MIN_RECORD_BYTES + fields["name_size"][starts]
    last_char, terminator = (
        data.take(name_ends - offset, mode="clip") for offset in (2, 1)
    )
    starts = starts[
        (last_char > ord(" ")) & (last_char <= ord("~")) & (terminator == 0)
    ]
    for _ in range(2):
        next_starts = starts + _INT_BYTES + fields["size"][starts]
        starts = starts[
            np.isin(next_starts, starts) | reached_eof & (next_starts == size)
        ]
    cursor.at = int(starts[0]) if len(starts) else size


def _skip_header(cursor: _Cursor) -> None:
    if not cursor.has(len(_MAGIC)) or not cursor.buffer.startswith(_MAGIC):
        raise ValueError("the BAM signature is missing")
    cursor.skip(len(_MAGIC))
    cursor.skip(cursor.length())
    num_refs = cursor.length()
    if not num_refs:
        raise ValueError("the header names no targets")
    for _ in range(num_refs):
        cursor.skip(cursor.length() + _INT_BYTES)


def _runs(cursor: _Cursor, first_record_no: int, end_offset: float) -> Iterator[dict]:
    batches, count = [], 0
    while cursor.has(3 * _INT_BYTES) and cursor.passed + cursor.at < end_offset:
        batches.append(_read_buffered_coordinates(cursor, end_offset - cursor.passed))
        count += batches[-1].shape[1]
        if count >= _RECORDS_PER_RUN:
            yield _run(first_record_no, *np.hstack(batches))
            first_record_no = first_record_no + count
            batches = []
            count = 0
    if not cursor.has(3 * _INT_BYTES) and cursor.at != len(cursor.buffer):
        raise ValueError("the content is cut short")
    if batches:
        yield _run(first_record_no, *np.hstack(batches))


def _read_buffered_coordinates(cursor: _Cursor, end_offset: float) -> np.ndarray:
    """Consume the records that start in the buffer and return their ref_ids and positions.

    Only the record sizes have to be read sequentially; field extraction is vectorized.
    """
    unpack_size = struct.Struct("<I").unpack_from
    buffer = cursor.buffer
    offset = cursor.at
    starts = []
    max_offset = min(len(buffer) - 3 * _INT_BYTES, end_offset - 1)
    while offset <= max_offset:
        starts.append(offset)
        offset += _INT_BYTES + unpack_size(buffer, offset)[0]
    cursor.at = offset
    int32_view = np.ndarray(len(buffer) - _INT_BYTES + 1, "<i4", buffer, strides=1)
    fields = int32_view[np.add.outer(np.arange(3) * _INT_BYTES, starts)]
    if fields[0].min() < _MIN_RECORD_BYTES:
        raise ValueError("a record is too short")
    return fields[1:]


def _run(first_record_no: int, ref_ids: np.ndarray, positions: np.ndarray) -> dict:
    is_ascending = (ref_ids == ref_ids[0]).all() and (
        positions[:-1] <= positions[1:]
    ).all()
    step = max(len(ref_ids) - 1, 1) if is_ascending else 1
    return {
        "first_no": first_record_no,
        "ref_ids": ref_ids[::step].tolist(),
        "positions": positions[::step].tolist(),
        "left_out": step - 1,
    }
