"""Single-pass, constant-memory checksumming, gzip decompression and line chunking of an object.

MD5 and gzip are inherently sequential, so these are the only steps that process a whole object.
"""

import codecs
import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

from strandgate.sources.gzip_entries import (
    WINDOW_BYTES,
    can_resume,
    guess_block_start,
    resume_decompressor,
)

PIECE_BYTES = 1 << 19
GZIP_MAGIC = b"\x1f\x8b"

_TRAILER_BYTES = 8


class ObjectReader:
    """Streams an object's content, decompressing it if gzipped and computing checksums as it reads.

    ``entry_point`` is the raw byte offset from which the latest chunk can be read independently,
    if any. Resuming inside a gzip member also requires ``entry_window``, passed to the new reader
    as ``window``. Finding these entry points is costly, so the search only starts at the offset
    ``enter_after``.
    """

    def __init__(
        self, stream: BinaryIO, is_hashing: bool = True, window: bytes | None = None
    ):
        self._stream = stream
        self._is_hashing = is_hashing
        self._size = 0
        self._md5 = hashlib.md5(usedforsecurity=False)
        self._content_md5 = hashlib.md5(usedforsecurity=False)
        self._gzip_state = "plain"
        self.entry_point: int | None = 0
        self.entry_window: bytes | None = None
        self.enter_after = math.inf
        self.content: Iterator[bytes] = self._read_content(window)

    @property
    def is_packed(self) -> bool:
        """Whether the content read so far was gzip-compressed."""
        return self._gzip_state != "plain"

    def finish(self) -> dict:
        """Consume the rest of the stream and return its size, checksums and gzip state."""
        for _ in self.content:
            pass
        while self._read():
            pass
        is_valid_gzip = self._gzip_state == "ok"
        return {
            "file_size": self._size,
            "calculated_md5sum": self._md5.hexdigest(),
            "gzip_state": self._gzip_state,
            "content_md5sum": self._content_md5.hexdigest() if is_valid_gzip else None,
        }

    def _read(self) -> bytes:
        chunk = self._stream.read(PIECE_BYTES)
        self._size += len(chunk)
        if self._is_hashing:
            self._md5.update(chunk)
        return chunk

    def _read_content(self, window: bytes | None) -> Iterator[bytes]:
        chunk = self._read()
        if window is None and not chunk.startswith(GZIP_MAGIC):
            while chunk:
                yield chunk
                self.entry_point, chunk = self._size, self._read()
            return
        self._gzip_state = "broken"
        try:
            if window is not None:
                chunk = yield from self._read_member(chunk, window)
                chunk = (chunk + self._read())[_TRAILER_BYTES:]
            while chunk and chunk[0]:
                chunk = yield from self._read_member(chunk)
        except (zlib.error, EOFError):
            return
        while chunk and not chunk.strip(b"\0"):
            chunk = self._read()
        if not chunk:
            self._gzip_state = "ok"

    def _read_member(self, compressed: bytes, window: bytes | None = None):
        """Yield one gzip member's content (the remainder if resuming) and return the bytes after it."""
        decompressor = (
            zlib.decompressobj(zlib.MAX_WBITS | 16)
            if window is None
            else resume_decompressor(window)
        )
        self.entry_point, self.entry_window = self._size - len(compressed), window
        window, buffered = window or b"", b""
        while True:
            decompressed = decompressor.decompress(compressed, PIECE_BYTES)
            if self._is_hashing:
                self._content_md5.update(decompressed)
            if decompressed:
                yield decompressed
                self.entry_point = None
            if decompressor.eof:
                return decompressor.unused_data + buffered or self._read()
            window = (window + decompressed[-WINDOW_BYTES:])[-WINDOW_BYTES:]
            if (compressed := decompressor.unconsumed_tail) or len(
                decompressed
            ) == PIECE_BYTES:
                continue
            if buffered and can_resume(decompressor, window, buffered):
                self.entry_point, self.entry_window = self._size - len(buffered), window
            compressed, buffered = (
                (buffered, b"") if buffered else self._read_up_to_entry()
            )

    def _read_up_to_entry(self) -> tuple[bytes, bytes]:
        """Read the next raw chunk, split at a candidate block start if an entry point is needed."""
        needs_entry_point = self._size >= self.enter_after
        if not (compressed := self._read()):
            raise EOFError
        split_offset = (
            guess_block_start(compressed) if needs_entry_point else len(compressed)
        )
        return compressed[:split_offset], compressed[split_offset:]


def line_runs(
    content: Iterable[bytes], longest: int, first_no: int = 1
) -> Iterator[dict]:
    """Split UTF-8 content into runs of complete lines, each with its first line number.

    Invalid bytes become U+FFFD, a leading byte order mark is dropped, and a trailing LF does not
    start a new line. Splitting the runs into lines is left to Spark. A line longer than ``longest``
    characters is emitted as non-empty fragments instead, each with its offset (``chars_before``),
    an ``is_last`` flag and the line's first character (``line_start``).
    """
    line_buffer, emitted_chars, line_start = "", 0, ""

    def pop_fragment() -> dict:
        nonlocal line_buffer, emitted_chars, line_start
        line_start = line_start if emitted_chars else line_buffer[0]
        text, line_buffer, chars_before = (
            line_buffer[:longest],
            line_buffer[longest:],
            emitted_chars,
        )
        emitted_chars = emitted_chars + longest if line_buffer else 0
        metadata = {
            "chars_before": chars_before,
            "is_last": not emitted_chars,
            "line_start": line_start,
        }
        return {"first_no": first_no, "text": text, **metadata}

    for text in _decode_chunks(
        content, longest, "\N{BYTE ORDER MARK}" * (first_no == 1)
    ):
        continuation, newline, remainder = text.partition("\n")
        line_buffer += continuation
        if len(line_buffer) > longest:
            yield pop_fragment()
        if not newline:
            continue
        lines = [] if emitted_chars else [line_buffer]
        if emitted_chars:
            yield pop_fragment()
            first_no += 1
        complete_lines, newline, line_buffer = remainder.rpartition("\n")
        if lines := lines + [complete_lines] * len(newline):
            yield {"first_no": first_no, "text": "\n".join(lines)}
            first_no += len(lines) + complete_lines.count("\n")
    if emitted_chars:
        yield pop_fragment()
    elif line_buffer:
        yield {"first_no": first_no, "text": line_buffer}


def _decode_chunks(
    content: Iterable[bytes], longest: int, prefix_to_strip: str
) -> Iterator[str]:
    decoded_chunks = codecs.iterdecode(content, "utf-8", "replace")
    for text in chain(
        [next(decoded_chunks, "").removeprefix(prefix_to_strip)], decoded_chunks
    ):
        yield from (
            text[offset : offset + longest] for offset in range(0, len(text), longest)
        )
