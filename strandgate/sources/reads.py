"""Pre-aggregate the clearly valid records in decompressed FASTQ content.

Reads are the bulk of an archive, and aggregating a run of them is cheaper than writing it out.
Only runs that contain anomalies, and records that span two runs, are passed on as text for full
validation. All checks are vectorized rather than applied record by record.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from strandgate.formats import READ_ALPHABET
from strandgate.sources.streams import line_runs

READ_STATS_SCHEMA = (
    "STRUCT<reads: BIGINT, shortest: INT, longest: INT, total_length: BIGINT>"
)

_SEQUENCE_BYTES = f"{READ_ALPHABET}\n".encode()


def read_runs(
    content: Iterable[bytes], longest: int, first_no: int = 1
) -> Iterator[dict]:
    """Yield ``line_runs``, replacing complete, clearly valid records with read statistics (``tally``)."""
    for run in line_runs(content, longest, first_no):
        first_no, text = run["first_no"], run["text"]
        if "chars_before" in run or "\r" in text or not text.isascii():
            yield run
            continue
        data = f"{text}\n".encode()
        offsets = np.append(
            0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
        )
        start_line = -(first_no - 1) % 4
        end_line = start_line + (len(offsets) - 1 - start_line) // 4 * 4
        if end_line <= start_line or not (
            stats := _compute_read_stats(data, offsets[start_line : end_line + 1])
        ):
            yield run
            continue
        yield {"tally": stats}
        if start_line:
            yield {"first_no": first_no, "text": text[: offsets[start_line] - 1]}
        if end_line < len(offsets) - 1:
            yield {"first_no": first_no + end_line, "text": text[offsets[end_line] :]}


def _compute_read_stats(
    data: bytes, offsets: np.ndarray
) -> tuple[int, int, int, int] | None:
    first_chars = np.frombuffer(data, np.uint8)[offsets[:-1]]
    line_lengths = np.diff(offsets) - 1
    read_lens = line_lengths[1::4]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    lines = pa.Array.from_buffers(pa.large_binary(), len(line_lengths), buffers)
    sequences = lines.take(np.arange(1, len(line_lengths), 4)).buffers()[2].to_pybytes()
    is_valid = (
        (first_chars[0::4] == ord("@")).all()
        and (first_chars[2::4] == ord("+")).all()
        and read_lens.all()
        and np.array_equal(read_lens, line_lengths[3::4])
        and not sequences.translate(None, _SEQUENCE_BYTES)
    )
    return (
        (
            len(read_lens),
            int(read_lens.min()),
            int(read_lens.max()),
            int(read_lens.sum()),
        )
        if is_valid
        else None
    )
