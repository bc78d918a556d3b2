import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandgate.llm import burrows_wheeler, queries, repeats
from tests.llm.corpus import (
    document_order,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows


def remove_repeats_by_brute_force(rows, length):
    """Return (id, removed spans, kept bytes) for each row, tracking all seen windows in a set."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=document_order):
        content = (row[1] or "").encode()
        drop_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen:
                drop_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [
            list(span)
            for drop, span in groupby(range(len(drop_mask)), drop_mask.__getitem__)
            if drop
        ]
        kept = bytes(byte for byte, drop in zip(content, drop_mask) if not drop)
        results[row] = (row[0], [(span[0], span[-1] + 1) for span in spans], kept)
    return [results[row] for row in rows]


def make_rows_with_repeats():
    passage = generate_text("passage", 80)
    line = generate_text("line", 9)
    texts = [
        f"{generate_text(n, 30)} {passage} {generate_text(-n - 1, 30)}"
        for n in range(12)
    ]
    texts += [edited(passage, 3, seed) for seed in range(12)]
    texts += [
        f"{generate_text(n % 5, 12)} {line} {generate_text(n % 7, 12)}"
        for n in range(35)
    ]
    texts += [
        passage,
        passage,
        "a" * 700,
        "ab" * 200,
        "é" * 120,
        "x" * 99,
        "x" * 99,
        "y" * 100,
    ] * 2
    duplicate_text = generate_text("copied", 60)
    texts += [
        duplicate_text,
        duplicate_text,
        f"{generate_text('lead', 9)} {duplicate_text}",
    ]
    text_to_split = generate_text("split", 30)
    texts += [text_to_split[:70], text_to_split[70:140], text_to_split]
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, passage),
        (3, passage + "!"),
    ]


@given(
    st.lists(st.text("ab", min_size=1, max_size=25), min_size=1, max_size=5),
    st.integers(1, 30),
)
@settings(deadline=None, database=None)
def test_bwt_merge_matches_sorted_rotations(shards, depth):
    step = burrows_wheeler.choose_step(depth)
    symbols = burrows_wheeler.encode_wide_symbols(
        [np.array([*text.encode()]) for text in shards], step
    )
    transforms = [
        burrows_wheeler.transform(shard_symbols, step) for shard_symbols in symbols
    ]
    rows, lcp_array = burrows_wheeler.merge(
        [bwt.symbols for bwt in transforms], step, depth
    )
    prefixes = [
        (text * (depth + 1))[start : start + depth]
        for text, bwt in zip(shards, transforms)
        for start in bwt.starts
    ]
    merged = [prefixes[row] for row in rows]
    assert merged == sorted(prefixes)
    for previous, prefix, lcp in zip(merged, merged[1:], lcp_array[1:]):
        assert lcp == max(
            n for n in range(0, depth + 1, step) if previous[:n] == prefix[:n]
        )


def test_chunks_cover_each_window_once_and_equal_windows_share_an_anchor():
    texts = [(text or "").encode() for _, text in make_rows_with_repeats()[:80]]
    anchors, covered = {}, []
    for text_idx, start, size, anchor_offset, anchor in zip(
        *repeats.split_into_chunks(pa.array(texts), 100)
    ):
        for pos in range(start, start + size - 99):
            covered.append((text_idx, pos))
            assignment = (anchor, start + anchor_offset - pos)
            assert (
                anchors.setdefault(texts[text_idx][pos : pos + 100], assignment)
                == assignment
            )
    assert covered == [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 99)
    ]


def check(spark, rows, length):
    result = repeats.remove_repeats(documents(spark, rows), length)
    assert_same_rows(
        result.select("doc_id", "removed", "kept"),
        remove_repeats_by_brute_force(rows, length),
    )


@pytest.mark.parametrize("length", [100, 23])
def test_injected_repeats_and_edge_case_rows(spark, length):
    check(spark, make_rows_with_repeats(), length)


def test_skewed_anchors_are_split_without_missing_repeats(spark, as_if_huge):
    check(spark, make_rows_with_repeats(), 100)


def test_empty_table(spark):
    check(spark, [], 100)


def test_report(spark, sample):
    rows = read_rows(sample, "documents", "doc_id", "text")
    expected = [
        (doc_id, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for (doc_id, spans, kept), (_, text) in zip(
            remove_repeats_by_brute_force(rows, 100), rows
        )
        for size in [len(text.encode())]
    ]
    assert_same_rows(queries.repeated_substrings(spark, sample), expected)
