import random
import re

import numpy as np
import xxhash

from strandgate.llm import bk_trees, queries, simhash
from strandgate.scaling.graph import connected_components
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, read_rows
from tests.support import assert_same_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority = "".join(
        str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)
    )
    return int(majority or "0", 2)


def group_by_brute_force(values, max_distance):
    groups = []
    for value in set(values):
        matches = [
            g for g in groups if any((value ^ x).bit_count() <= max_distance for x in g)
        ]
        groups = [g for g in groups if g not in matches] + [{value}.union(*matches)]
    return groups


def expected_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    group_ids = {
        fp: min(group)
        for group in group_by_brute_force(fingerprints, 2)
        for fp in group
    }
    canonical_ids = {}
    for doc_id, fp in sorted(
        (n, fp) for (n, _), fp in zip(rows, fingerprints) if n is not None
    ):
        canonical_ids.setdefault(group_ids[fp], doc_id)
    return [
        (n, f"{fp:016x}", canonical_ids.get(group_ids[fp]))
        for (n, _), fp in zip(rows, fingerprints)
    ]


def make_clustered_fingerprints(count):
    rng = random.Random(count)
    values = [rng.getrandbits(63) for _ in range(4)]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 3)))
        values.append(rng.choice(values) ^ flip_mask)
    return sorted(set(values))


def make_near_duplicates():
    base = generate_text("base", 900)
    return [
        *((n, f"{base} {generate_text(n, n % 3)}") for n in range(20, 0, -1)),
        *make_edge_case_rows(),
    ]


def test_bk_tree_radius_search_matches_brute_force():
    values = np.array(make_clustered_fingerprints(400)) - 2**62
    offsets = np.array([0, 1, 150, len(values)])
    forest = bk_trees.BKForest(*bk_trees.build_trees(values, offsets), offsets)
    for tree, radius in [(0, 2), (1, 2), (2, 0), (2, 5), (1, 64)]:
        tree_values = values[offsets[tree] : offsets[tree + 1]]
        actual = zip(*forest.within(radius, values, np.full(len(values), tree)))
        expected = [
            (a, b)
            for a in values
            for b in tree_values[bk_trees.hamming_distance(tree_values, a) <= radius]
        ]
        assert sorted(actual) == sorted(expected)


def test_splitting_shards_preserves_connected_components(spark, as_if_huge):
    values = make_clustered_fingerprints(120)
    df = spark.createDataFrame([(value,) for value in values], "fingerprint BIGINT")
    actual = {}
    for node, component in connected_components(
        simhash.link_similar_fingerprints(df, 2)
    ).collect():
        actual.setdefault(component, set()).add(node)
    expected = [group for group in group_by_brute_force(values, 2) if len(group) > 1]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_report(spark, sample):
    rows = read_rows(sample, "documents", "doc_id", "text")
    assert_same_rows(queries.simhash_groups(spark, sample), expected_groups(rows))


def test_edge_case_rows(spark):
    groups = simhash.near_duplicate_groups(
        documents(spark, make_near_duplicates())
    ).collect()
    actual = [(n, f"{fp % 2**64:016x}", canonical_id) for n, fp, canonical_id in groups]
    assert_same_rows(actual, expected_groups(make_near_duplicates()))


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(spark, make_near_duplicates())
    deduped_df = simhash.drop_near_duplicates(docs)
    canonical_rows = {
        (n, fp)
        for n, fp, canonical_id in expected_groups(make_near_duplicates())
        if n == canonical_id
    }
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "row"),
        [(doc_id, "own") for doc_id, _ in canonical_rows],
    )


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
