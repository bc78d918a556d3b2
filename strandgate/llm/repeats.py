"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need one shuffle per merge pass, so suffixes are first
partitioned to colocate matches in the same task:

1. Each sliding window of the repeat length selects an *anchor* (minimizer), its substring with the
   smallest hash. Identical windows select identical anchors. Consecutive windows that share an
   anchor form a *chunk*, stored in the ``piece`` column.
2. A chunk with a unique anchor contains no duplicates, so its bytes are never shuffled.
3. The remaining chunks are partitioned by anchor. Each task splits its chunks into shards, builds
   a BWT per shard, merges the BWTs, and finds duplicates from the resulting intervals.

To limit skew, whole texts and chunks with hot anchors are deduplicated first. If an anchor still
has too many distinct chunks, they are split into smaller ones, whose windows share more bytes that
can serve as a longer anchor.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandgate.functions.sql import exprs
from strandgate.llm import burrows_wheeler
from strandgate.llm.batches import (
    bounded_slices,
    flatten_bytes,
    flatten_lists,
    map_batches,
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    byte_lengths,
    text_or_empty,
)
from strandgate.llm.identity import KEY, wrap_with_key, unwrap_rows
from strandgate.runtime import get_block_rows, materialize
from strandgate.scaling.joins import Lookup, union_all

_SCAN_BYTES = 1 << 16
_MERGE_BYTES = 1 << 16
_SHARDS_PER_MERGE = 4
_NARROWER_WIDTHS = (8, 1)
_DEDUP_SALT_BUCKETS = 1 << 12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_POSITION_EXPR = "struct(id, digest, start)"

# With starts and ends sorted independently, a merged range ends where the next start exceeds its end.
_MAXIMAL_RUNS_EXPR = """zip_with(
    filter(starts, (start, n) -> nvl(start > get(ends, n - 1), true)),
    filter(ends, (stop, n) -> nvl(get(starts, n + 1) > stop, true)),
    (start, stop) -> named_struct('start', bigint(start), 'end', bigint(stop)))"""
_KEPT_BYTES_EXPR = """transform(array(binary(text)), bytes -> binary(array_join(
    zip_with(array_prepend(removed.end, 0L), array_append(removed.start, bigint(length(bytes))),
        (start, stop) -> string(substring(bytes, start + 1, stop - start))), '')))[0]"""


def remove_repeats(docs: DataFrame, window_size: int = 100) -> DataFrame:
    """Add ``removed``, the duplicate byte ranges of ``text``, and ``kept``, the remaining bytes.

    A byte is removed if it lies in a substring of ``window_size`` bytes that also starts earlier,
    either in a document with a smaller ``doc_id`` or in the same document. Substrings never span
    documents, may overlap, and are matched against the original input. ``removed`` lists merged,
    half-open (start, end) ranges. These may split a multibyte character, so ``kept`` is binary.

    Null text is treated as empty, and null IDs sort last. Rows with the same ID and text count as
    one document and get the same result. Existing columns with these two names are overwritten.
    Long texts are never truncated, and empty input gives empty output.
    """
    if window_size < 8:
        raise ValueError("a repeat must be at least 8 bytes long")
    long_texts = (
        wrap_with_key(docs)
        .where(f"octet_length(text) >= {window_size}")
        .select(*KEY, "text")
    )
    originals, duplicate_ranges = _split_duplicate_texts(long_texts)
    ranges_by_doc = (
        union_all(
            duplicate_ranges, _find_repeated_ranges(long_texts, originals, window_size)
        )
        .groupBy(*KEY)
        .agg(*exprs("collect_set(struct(start, end)) AS runs"))
        .selectExpr(
            *KEY, "sort_array(runs.start) AS starts", "sort_array(runs.end) AS ends"
        )
        .selectExpr(*KEY, f"{_MAXIMAL_RUNS_EXPR} AS removed")
    )
    deduplicated = (
        Lookup.computed(ranges_by_doc, *KEY)
        .join(wrap_with_key(docs).drop("text"), "id", "left")
        .withColumns(
            {
                "text": text_or_empty("row.text"),
                "removed": expr("nvl(removed, array())"),
            }
        )
        .withColumn("kept", expr(_KEPT_BYTES_EXPR))
    )
    return unwrap_rows(deduplicated, "removed", "kept")


class Chunks(NamedTuple):
    """Runs of windows that share an anchor. ``lead`` is the anchor's byte offset in its chunk."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray

    @property
    def number(self) -> np.ndarray:
        """The index of each chunk within its text."""
        return np.arange(len(self.text)) - np.searchsorted(self.text, self.text)


def split_into_chunks(texts: pa.Array, window_size: int) -> Chunks:
    """Split texts so that each window of ``window_size`` bytes belongs to exactly one chunk."""
    data, offsets = flatten_bytes(texts)
    num_windows = len(data) - window_size + 1
    anchor_changes = [np.empty((3, 0), np.int64)]
    for scan_offset in range(0, num_windows, _SCAN_BYTES):
        segment = data[scan_offset : scan_offset + _SCAN_BYTES + window_size - 1]
        anchor_changes.append(
            _find_anchor_changes(
                segment, offsets[offsets >= scan_offset] - scan_offset, window_size
            )
        )
        anchor_changes[-1][:2] += scan_offset
    starts, anchor_positions, anchors = np.hstack(anchor_changes)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, num_windows)[1:] + window_size - 1, offsets[text_indices + 1]
    )
    columns = (
        text_indices,
        starts - offsets[text_indices],
        ends - starts,
        anchor_positions - starts,
        anchors,
    )
    return Chunks(*(column[ends - starts >= window_size] for column in columns))


def _find_anchor_changes(
    data: np.ndarray, text_starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a three-row array of chunk starts, anchor positions and anchor hashes."""
    anchor_bytes = _anchor_bytes(window_size)
    num_hashes = len(data) - anchor_bytes + 1
    uint64_words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    hashes = np.zeros(num_hashes, np.uint64)
    for offset in range(0, anchor_bytes, 8):
        hashes ^= uint64_words[offset : offset + num_hashes]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)

    # Pack the position into the low bits so that the leftmost position breaks hash ties.
    minimizers = hashes.view(np.int64) & -(1 << 32) | np.arange(num_hashes)
    num_covered = 1
    num_candidates = window_size - anchor_bytes + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step

    is_chunk_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
    is_chunk_start[text_starts[text_starts < len(is_chunk_start)]] = True
    starts = np.flatnonzero(is_chunk_start)
    anchor_positions = minimizers[starts] & 0xFFFFFFFF
    return np.stack([starts, anchor_positions, hashes[anchor_positions].view(np.int64)])


def _anchor_bytes(window_size: int) -> int:
    """Return about a third of the window: longer anchors are rarer, shorter ones give fewer chunks."""
    return max(8, window_size // 24 * 8)


def _split_duplicate_texts(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each text's first key and ``copies`` count, and full-text ranges for its duplicates."""
    checksum_expr = "unhex(sha2(text, 256)) AS checksum"
    keys = materialize(
        texts.selectExpr(*KEY, checksum_expr, "octet_length(text) AS end")
    )
    originals = materialize(
        keys.groupBy("checksum", "digest").agg(
            *exprs("min(id) AS id", "count(*) AS copies")
        )
    )
    first_ids = originals.where("copies > 1").selectExpr("checksum", "id AS first_id")
    duplicates = Lookup(first_ids, "checksum").join(keys, "id").where("id > first_id")
    return originals.drop("checksum"), duplicates.selectExpr(*KEY, "0 AS start", "end")


def _find_repeated_ranges(
    texts: DataFrame, originals: DataFrame, window_size: int
) -> DataFrame:
    """Return byte ranges (id, digest, start, end) covering all duplicate windows in ``originals``."""
    skew_threshold = max(2, get_block_rows(texts.sparkSession) // 8)
    candidates = Lookup.computed(
        _find_candidate_chunks(texts, originals, window_size, skew_threshold), *KEY
    )
    chunks_to_index = [
        _fetch_chunks(texts, candidates.where("NOT crowded"), window_size)
    ]
    skewed_chunks = materialize(
        _fetch_chunks(texts, candidates.where("crowded"), window_size)
    )
    duplicate_ranges = []
    for width in (None, *_NARROWER_WIDTHS):
        if skewed_chunks.isEmpty():
            break
        distinct_chunks, new_ranges = _deduplicate_chunks(
            _subdivide_chunks(skewed_chunks, window_size, width)
            if width
            else skewed_chunks
        )
        anchor_counts = Lookup.computed(
            distinct_chunks.groupBy("anchor").count().where("count > 1"), "anchor"
        )
        counted_chunks = anchor_counts.join(distinct_chunks, "id, digest, start")
        duplicate_ranges += new_ranges
        chunks_to_index.append(
            counted_chunks.where(f"count <= {skew_threshold}").drop("count")
        )
        skewed_chunks = counted_chunks.where(f"count > {skew_threshold}").drop("count")
    window_ranges = map_batches(
        union_all(*chunks_to_index)
        .drop("lead")
        .repartition("anchor")
        .sortWithinPartitions("anchor"),
        lambda batches: (
            _find_duplicate_windows(chunks, window_size)
            for chunks in _rebatch_by_anchor(batches)
        ),
        "id BIGINT, digest BIGINT, start INT, end INT",
    )
    return union_all(window_ranges, *duplicate_ranges)


def _find_candidate_chunks(
    texts: DataFrame, originals: DataFrame, window_size: int, skew_threshold: int
) -> DataFrame:
    """Return each original's chunk indices with recurring anchors, split by skew (``crowded``)."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch, chunks in _chunk_batches(batches, window_size):
            yield [batch["digest"].take(chunks.text), chunks.number, chunks.anchor]

    schema = "digest BIGINT, number INT, anchor BIGINT"
    chunks = map_batches(texts.select("digest", "text"), extract_anchors, schema)
    recurring_anchors = materialize(chunks.groupBy("anchor").count().where("count > 1"))
    hot_anchors = Lookup(
        recurring_anchors.where(f"count > {skew_threshold}").toDF(
            "anchor", "common_count"
        ),
        "anchor",
    )
    # Chunks with hot anchors already have their counts, so rehash their keys to avoid join skew.
    chunks_by_text = (
        hot_anchors.join(chunks, "digest, number", "left")
        .withColumn(
            "anchor", expr("nvl2(common_count, xxhash64(digest, number), anchor)")
        )
        .join(recurring_anchors, "anchor", "left")
        .selectExpr("digest", "number", "nvl(common_count, count) AS uses")
        .where("uses IS NOT NULL")
        .groupBy("digest")
        .agg(*exprs("collect_set(struct(number, uses)) AS pieces"))
    )
    chunk_indices_expr = f"filter(pieces, p -> p.uses > copies AND crowded = (p.uses > {skew_threshold})).number"
    return (
        chunks_by_text.join(originals, "digest")
        .selectExpr("*", "explode(array(false, true)) AS crowded")
        .selectExpr(*KEY, "crowded", f"{chunk_indices_expr} AS numbers")
        .where("size(numbers) > 0")
    )


def _fetch_chunks(texts: DataFrame, candidates: Lookup, window_size: int) -> DataFrame:
    """Return the candidate chunks with their bytes extracted from ``texts``."""

    def extract_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch, chunks in _chunk_batches(batches, window_size):
            chunk_indices, list_offsets = flatten_lists(batch["numbers"])
            candidate_keys = (
                offsets_to_parent_indices(list_offsets) << 32 | chunk_indices
            )
            selected = np.flatnonzero(
                np.isin(chunks.text << 32 | chunks.number, candidate_keys)
            )
            data, offsets = flatten_bytes(batch["text"])
            for chunk_slice in bounded_slices(chunks.size[selected], 16 * _SCAN_BYTES):
                text_indices, starts, sizes, anchor_offsets, anchors = (
                    column[selected[chunk_slice]] for column in chunks
                )
                chunk_bytes = _to_binary_array(
                    data[ranges(offsets[text_indices] + starts, sizes)],
                    sizes_to_offsets(sizes),
                )
                yield [
                    *(batch[name].take(text_indices) for name in KEY),
                    starts,
                    anchor_offsets,
                    chunk_bytes,
                    anchors,
                ]

    schema = (
        "id BIGINT, digest BIGINT, start INT, lead INT, piece BINARY, anchor BIGINT"
    )
    return map_batches(
        candidates.join(texts, "id").drop("crowded"), extract_chunks, schema
    )


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[tuple[pa.RecordBatch, Chunks]]:
    for batch in batches:
        for row_slice in bounded_slices(byte_lengths(batch["text"]), _SCAN_BYTES):
            yield batch[row_slice], split_into_chunks(
                batch["text"][row_slice], window_size
            )


def _deduplicate_chunks(chunks: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the first occurrence of each chunk and the byte ranges of its duplicates.

    To limit skew, chunks are deduplicated within salted groups before the global pass.
    """
    duplicate_ranges = []
    for salt in (f", pmod(xxhash64(id, digest), {_DEDUP_SALT_BUCKETS})", ""):
        window_spec = f"PARTITION BY anchor, piece{salt} ORDER BY {_POSITION_EXPR} ROWS UNBOUNDED PRECEDING"
        ranked = materialize(
            chunks.selectExpr(
                *chunks.drop("piece").columns,
                f"IF(row_number() OVER ({window_spec}) = 1, piece, NULL) AS first",
                f"IF({_POSITION_EXPR} > first({_POSITION_EXPR}) OVER ({window_spec}), length(piece), NULL) AS lost",
            )
        )
        duplicate_ranges.append(
            ranked.where("lost > 0").selectExpr(*KEY, "start", "start + lost AS end")
        )
        chunks = (
            ranked.where("first IS NOT NULL")
            .drop("lost")
            .withColumnRenamed("first", "piece")
        )
    return chunks, duplicate_ranges


def _subdivide_chunks(chunks: DataFrame, window_size: int, width: int) -> DataFrame:
    """Split chunks into bands of at most ``width`` windows, re-anchored on their shared bytes.

    Bands are numbered relative to the previous anchor, so identical windows get the same ``band``
    in their chunks, and every window in a band contains all the bytes of the new anchor.
    """
    num_windows_expr = f"(length(piece) - {window_size} + 1)"
    bands_expr = f"sequence(int((lead - {num_windows_expr} + 1) DIV {width}), int(lead DIV {width}))"
    shared_bytes_expr = (
        f"substring(piece, lead - band * {width} + 1, {window_size - width + 1})"
    )
    return (
        chunks.selectExpr("*", f"explode({bands_expr}) AS band")
        .selectExpr(
            "*",
            f"greatest(0, lead - band * {width} - {width - 1}) AS first_window",
            f"least({num_windows_expr} - 1, lead - band * {width}) AS last_window",
        )
        .selectExpr(
            *KEY,
            "start + first_window AS start",
            "lead - first_window AS lead",
            f"substring(piece, first_window + 1, last_window - first_window + {window_size}) AS piece",
            f"xxhash64(band, {shared_bytes_expr}) AS anchor",
        )
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted chunks to about ``_MERGE_BYTES``, keeping each anchor in one batch."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        anchors = batch["anchor"].to_numpy()
        group_starts = np.flatnonzero(
            np.concatenate([[True], anchors[1:] != anchors[:-1]])
        )
        group_sizes = np.diff(
            sizes_to_offsets(byte_lengths(batch["piece"]))[group_starts]
        )
        for group_slice in bounded_slices(group_sizes, _MERGE_BYTES):
            yield batch[
                group_starts[group_slice.start] : group_starts[group_slice.stop]
            ]
        remainder = batch[group_starts[-1] :]
    if remainder is not None and len(remainder):
        yield remainder


def _compute_intervals(
    strings: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge per-shard BWTs and return each position's interval and each string's start offset."""
    shard_ids = np.arange(len(strings)) % _SHARDS_PER_MERGE
    order = np.argsort(shard_ids, kind="stable")
    data, offsets = flatten_bytes(strings.take(order))
    text = np.insert(data.astype(np.int16) + 1, offsets[1:], burrows_wheeler.SEPARATOR)
    string_starts = offsets + np.arange(len(offsets))
    shards = np.split(text, string_starts[np.cumsum(np.bincount(shard_ids))[:-1]])
    return (
        burrows_wheeler.find_repeat_intervals(shards, window_size),
        string_starts[np.argsort(order)],
    )


def _find_duplicate_windows(
    chunks: pa.RecordBatch, window_size: int
) -> list[np.ndarray]:
    """Return byte ranges of the windows in ``chunks`` that are not the first in their BWT interval."""
    encoded = chunks["piece"].dictionary_encode()
    intervals, string_starts = _compute_intervals(encoded.dictionary, window_size)
    window_counts = byte_lengths(chunks["piece"]) - window_size + 1
    window_intervals = intervals[
        ranges(string_starts[encoded.indices.to_numpy()], window_counts)
    ]

    ids, digests, starts = (chunks[name].to_numpy() for name in (*KEY, "start"))
    id_rank, digest_rank = (
        np.unique(key, return_inverse=True)[1] for key in (ids, digests)
    )
    doc_rank = np.unique(id_rank * len(chunks) + digest_rank, return_inverse=True)[1]
    positions = ranges((doc_rank << 32) + starts, window_counts)
    first_positions = np.full(len(intervals) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first_positions, window_intervals, positions)
    is_duplicate = positions > first_positions[window_intervals]

    positions = positions[is_duplicate]
    chunk_indices = offsets_to_parent_indices(sizes_to_offsets(window_counts))[
        is_duplicate
    ]
    is_run_start = np.diff(positions, prepend=-2) != 1
    is_run_end = np.roll(is_run_start, -1)
    run_starts = positions[is_run_start] & 0xFFFFFFFF
    last_window_starts = positions[is_run_end] & 0xFFFFFFFF
    return [
        ids[chunk_indices[is_run_start]],
        digests[chunk_indices[is_run_start]],
        run_starts,
        last_window_starts + window_size,
    ]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
