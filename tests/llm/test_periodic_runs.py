import hashlib
import random
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandgate.llm import periodic_runs, queries, suffix_classes
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def find_runs_by_brute_force(words, min_repeats=4, min_words=6):
    """Return (start, length, period) for each run by checking every period at every position."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos + period == len(words) or words[pos] != words[pos + period]:
                if pos + period - start >= max(min_words, min_repeats * period):
                    periods.setdefault((start, pos + period - start), period)
                start = pos + 1
    return sorted(
        ((*run, period) for run, period in periods.items()), key=lambda run: run[::2]
    )


def expected(text):
    words = (text or "").encode().split()
    runs = find_runs_by_brute_force(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        runs,
        b" ".join(word for i, word in enumerate(words) if i not in dropped).decode(),
    )


def make_repetitive_text(seed):
    rng = random.Random(seed)
    parts = (
        f"{generate_text(rng.random(), rng.randint(1, 4))} " * rng.randint(1, 7)
        for _ in range(5)
    )
    return ("".join(parts) + rng.choice(" \n\t\v")) * rng.choice((1, 1, 4, 5))


def fibonacci_word(min_length):
    previous, word = [0], [0, 1]
    while len(word) < min_length:
        previous, word = word, word + previous
    return word


stretches = st.builds(
    list.__mul__, st.lists(st.integers(0, 2), max_size=5), st.integers(1, 8)
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(stretches, max_size=5),
    st.integers(1, 4),
    st.integers(2, 5),
    st.integers(0, 14),
)
def test_runs_match_brute_force(parts, num_repeats, min_repeats, min_words):
    symbols = sum(parts, []) * num_repeats
    with patch.object(suffix_classes, "_BLOCK_POSITIONS", 2):
        actual = periodic_runs.find_maximal_runs(
            np.array(symbols, np.int64), min_repeats, min_words
        )
    assert [(s, n, p) for s, p, n in actual] == find_runs_by_brute_force(
        symbols, min_repeats, min_words
    )


def test_finds_nested_runs_in_fibonacci_word():
    word = fibonacci_word(600)
    actual = periodic_runs.find_maximal_runs(np.array(word), 2, 2)
    assert [(s, n, p) for s, p, n in actual] == find_runs_by_brute_force(word, 2, 2)


def test_finds_runs_in_documents_and_edge_case_rows(spark):
    boundary_rows = [(100 + n, "a a a a a") for n in range(3)]
    short_rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 1000]
    rows = [
        *((n, make_repetitive_text(n)) for n in range(60)),
        *boundary_rows,
        *short_rows,
    ]
    actual = periodic_runs.find_runs(documents(spark, rows))
    assert_same_rows(
        actual.select("doc_id", "runs", "collapsed", "score"),
        [(doc_id, *expected(text), "own") for doc_id, text in rows],
    )
    assert periodic_runs.find_runs(documents(spark, [])).isEmpty()
    assert (
        periodic_runs.find_runs(documents(spark, [(1, None)])).first().collapsed == ""
    )


def test_long_text_is_searched_without_truncation(spark):
    pattern = " ".join(f"w{n}" for n in range(25_000))
    text = "x " * 100_000 + f"{pattern} " * 4 + "end " * 6
    (row,) = periodic_runs.find_runs(documents(spark, [(1, text)])).collect()
    assert row.runs == [(0, 100_000, 1), (100_000, 100_000, 25_000), (200_000, 6, 1)]
    assert row.collapsed == f"x {pattern} end"


def test_rejects_min_rounds_below_two(spark):
    with pytest.raises(ValueError):
        periodic_runs.find_runs(documents(spark, []), min_rounds=1)


def build_report_by_brute_force(doc_id, text):
    runs, collapsed = expected(text)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    digests = (
        hashlib.sha256(value.encode()).hexdigest() for value in (runs_csv, collapsed)
    )
    return doc_id, len(runs), *top_run_fields, *digests


def test_report(spark):
    tied_runs_text = "a b " * 6 + "c " * 6
    rows = [
        *((n, make_repetitive_text(n)) for n in range(30)),
        (30, tied_runs_text),
        (31, None),
    ]
    report = queries.periodic_run_report(documents(spark, rows))
    assert_same_rows(report, [build_report_by_brute_force(*row) for row in rows])
