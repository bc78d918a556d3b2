import hashlib
import random
import re
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pytest

from strandgate.llm import edit_distance, lines
from strandgate.llm.crowded_segments import BUCKET_KEYS, split_skewed_buckets
from strandgate.runtime import BLOCK_ROWS_SETTING
from tests.llm.corpus import (
    document_order,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
)
from tests.support import LARGE_INPUT_CONF, assert_same_rows, settings


def find_similar_pairs_by_brute_force(spark, texts, max_edits, min_chars):
    """Find similar pairs by applying Spark's built-in Levenshtein to every length-eligible pair."""
    eligible_texts = sorted(text for text in set(texts) if len(text) >= min_chars)
    pairs = [
        (a, b)
        for a, b in combinations(eligible_texts, 2)
        if abs(len(a) - len(b)) <= max_edits
    ]
    pairs_df = spark.createDataFrame(pairs, "a STRING, b STRING")
    similar_df = pairs_df.selectExpr(
        "*", f"levenshtein(a, b, {max_edits}) AS edits"
    ).where("edits >= 0")
    return similar_df.collect()


def expected_cleaning_results(spark, rows):
    occurrences = {}
    for row in sorted(set(rows), key=document_order):
        for line_no, line in enumerate((row[1] or "").split("\n")):
            if line.strip():
                occurrences.setdefault(line, []).append((row, line_no))
    clusters = {line: {line} for line in occurrences}
    degree = dict.fromkeys(occurrences, 0)
    for a, b, _ in find_similar_pairs_by_brute_force(spark, occurrences, 3, 32):
        degree[a], degree[b] = degree[a] + 1, degree[b] + 1
        clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    rank = {line: i for i, line in enumerate(occurrences)}
    for row in rows:
        doc_lines = row[1].split("\n") if row[1] else []
        retained_lines = []
        shared_lines = []
        for line_no, line in enumerate(doc_lines):
            cluster_lines = sorted(clusters.get(line, []), key=rank.get)
            members = [
                occurrence
                for cluster_line in cluster_lines
                for occurrence in occurrences[cluster_line]
            ]
            is_duplicate = bool(members) and members[0] != (row, line_no)
            if len(members) > 1:
                shared_lines.append(
                    (
                        line_no,
                        members[0][0][0],
                        members[0][1],
                        degree[line],
                        is_duplicate,
                    )
                )
            retained_lines += [] if is_duplicate else [line]
        yield row[0], row[1] and "\n".join(retained_lines), len(doc_lines), len(
            doc_lines
        ) - len(retained_lines), shared_lines


def make_boundary_length_lines():
    """Generate edited lines with lengths around the minimum and the length-class boundaries."""
    base_lines = [
        generate_text(size, 60)[:size] for size in (12, 31, 33, 47, 48, 64, 81, 200)
    ] + ["ab" * 24]
    return [
        edited(base_line, seed % 5, seed)
        for base_line in base_lines
        for seed in range(14)
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 3, 6])
def test_banded_distance_equals_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    base_texts = [
        "".join(rng.choices("abé", k=rng.randint(1, 90))) for _ in range(1500)
    ]
    pairs = [
        (text, edited(text, n % 10, n) or "a") for n, text in enumerate(base_texts)
    ]
    distance_expr = edit_distance.banded_distance("a", "b", max_edits)
    pairs_df = spark.createDataFrame(pairs, "a STRING, b STRING")
    distances = pairs_df.selectExpr(
        distance_expr, f"nullif(levenshtein(a, b, {max_edits}), -1)"
    ).collect()
    assert [banded for banded, _ in distances] == [builtin for _, builtin in distances]


def test_sketch_counts_every_character(spark):
    texts = [
        "a",
        " ",
        "é",
        "only common letters",
        "ÆØ 漢字\r\0 Aa!A",
        *make_boundary_length_lines(),
    ]
    gray_codes = (0, 1, 1 + (1 << 32), 1 << 32)
    histograms = (
        Counter(ord(character) & 31 for character in f"{text}.") for text in texts
    )
    expected = [
        sum(gray_codes[count % 4] << bit for bit, count in histogram.items())
        for histogram in histograms
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    sketches_df = docs_df.selectExpr("doc_id", edit_distance.sketch("text"))
    assert_same_rows(sketches_df, list(enumerate(expected)))


def test_checkpoint_size_is_linear_in_near_duplicate_count(spark):
    checkpoint_row_counts = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_count(df):
        checkpoint_row_counts.append(
            (checkpointed_df := original_checkpoint(df)).count()
        )
        return checkpointed_df

    rows = [
        (n, f"You are visitor number {n:03} on this page today") for n in range(1000)
    ]
    with patch.object(dataframe_cls, "checkpoint", checkpoint_and_count):
        deduplicated_df = lines.remove_repeated_lines(documents(spark, rows))
    shared_lines_df = deduplicated_df.selectExpr("inline(shared_lines)").select(
        "class_doc_id", "n_links"
    )
    assert_same_rows(shared_lines_df, [(0, 999)] * 1000)
    assert max(checkpoint_row_counts) <= 10 * len(rows)


def assert_finds_every_pair(spark, texts, max_edits, min_chars):
    lines_df = spark.createDataFrame([(line,) for line in texts], "line STRING")
    similar_pairs = lines.find_similar_lines(lines_df, max_edits, min_chars).collect()
    expected = [
        sorted(hashlib.md5(line.encode()).digest() for line in (a, b))
        for a, b, _ in find_similar_pairs_by_brute_force(
            spark, texts, max_edits, min_chars
        )
    ]
    assert_same_rows([sorted(map(bytes, row)) for row in similar_pairs], expected)


def make_templated_lines(fields):
    return [
        f"This page was served in reply to the request {field}." for field in fields
    ]


def comparisons_before_and_after_splitting(spark, texts):
    lines_df = spark.createDataFrame(
        [(line, len(line)) for line in texts], "line STRING, length INT"
    )
    join_inputs = lines.build_index_and_probes(lines_df, 3, 32)
    with settings(spark, {BLOCK_ROWS_SETTING: "1024"}):
        input_variants = join_inputs, split_skewed_buckets(*join_inputs, 3)
        return [
            index_df.join(probes_df, BUCKET_KEYS).count()
            for index_df, probes_df in input_variants
        ]


@pytest.mark.parametrize("max_edits, min_chars", [(1, 8), (4, 30)])
def test_similarity_join_finds_every_pair(spark, max_edits, min_chars):
    assert_finds_every_pair(spark, make_boundary_length_lines(), max_edits, min_chars)


@pytest.mark.parametrize(
    "max_edits, limits", [(2, LARGE_INPUT_CONF), (3, {BLOCK_ROWS_SETTING: "5"})]
)
def test_bucket_splitting_preserves_all_pairs(spark, max_edits, limits):
    """A third of the fields share a prefix, forcing a bucket to be split more than once."""
    fields = [
        generate_text(n % 3 and n, 9)[:8] + generate_text(-n - 0.5, 9)[:12]
        for n in range(60)
    ]
    texts = make_templated_lines(
        edited(field, n % 4, f"{field}{n}") for field in fields for n in range(8)
    )
    texts += [edited(text, 1 + n % 3, n) for n, text in enumerate(texts[::4])]
    with settings(spark, limits):
        assert_finds_every_pair(spark, texts, max_edits, 32)


def test_bucket_splitting_avoids_quadratic_comparisons_for_templated_lines(spark):
    texts = make_templated_lines(
        hashlib.md5(bytes(n)).hexdigest()[:16] for n in range(1000)
    )
    before, after = comparisons_before_and_after_splitting(spark, texts)
    assert before >= len(texts) ** 2 and after < 20 * len(texts)


def test_bucket_splitting_is_skipped_for_near_duplicates(spark):
    base_line = generate_text("base", 30)
    texts = {
        base_line[:pos] + char + base_line[pos + 1 :]
        for pos in range(len(base_line))
        for char in "XYZ"
    }
    before, after = comparisons_before_and_after_splitting(spark, texts)
    assert after == before


def test_deduplication_handles_edge_case_rows_without_python_udfs(spark, as_if_huge):
    rng = random.Random(0)
    line_pool = [*make_boundary_length_lines(), "", " ", "Yes.", "Yes."]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=4))) for n in range(60)
    ] + make_edge_case_rows()
    deduplicated_df = lines.remove_repeated_lines(documents(spark, rows))
    result_df = deduplicated_df.select(
        "doc_id", "text", "n_lines", "n_removed", "shared_lines", "lines"
    )
    assert_same_rows(
        result_df, [(*row, "own") for row in expected_cleaning_results(spark, rows)]
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)


def test_empty_table(spark):
    assert lines.remove_repeated_lines(documents(spark, [])).isEmpty()
