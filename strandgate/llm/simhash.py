"""Near-duplicate detection using SimHash fingerprints and Burkhard-Keller trees (BK-trees).

Fingerprints within Hamming distance ``d`` match in at least two of any ``d + 2`` bit blocks.
Distinct fingerprints are therefore sharded once per pair of blocks, each shard is indexed as a
BK-tree, and a fingerprint is searched only in its own shards. Oversized shards are split into
trees of bounded size.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from strandgate.functions.sql import exprs
from strandgate.llm import bk_trees
from strandgate.llm.batches import (
    add_text_columns,
    flatten_lists,
    to_list_array,
    map_batches,
    offsets_to_parent_indices,
)
from strandgate.llm.identity import KEY, NULL_ID_SENTINEL, wrap_with_key, unwrap_rows
from strandgate.llm.union_find import find_roots, union
from strandgate.runtime import get_block_rows, materialize
from strandgate.scaling.graph import connected_components
from strandgate.scaling.joins import Lookup

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PROBE_BATCH_SIZE = 512


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split
    on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_bits`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts have fingerprint 0 and are linked
    like any other text. Duplicate rows are preserved. A null id belongs to its component but is
    never chosen as its id, so a component with only null ids has a null ``component_id``. Other
    columns are ignored. Texts are never truncated, and empty input returns an empty result.
    """
    return _with_group_leaders(docs, shingle_words, max_bits).selectExpr(
        "doc_id",
        "fingerprint",
        f"nullif(leader.id, {NULL_ID_SENTINEL}) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``.

    Rows with the same id and text are deduplicated. All columns pass through unchanged, regardless
    of their names.
    """
    duplicate_keys = (
        _with_group_leaders(docs, shingle_words, max_bits)
        .groupBy(*KEY)
        .agg(*exprs("count(*) AS copies", "any(leader = struct(id, digest)) AS leads"))
        .where("copies > 1 OR NOT leads")
        .drop("copies")
    )
    rows = Lookup.computed(duplicate_keys, *KEY).join(
        wrap_with_key(docs).drop("text"), "id", "left"
    )
    deduplicated = (
        rows.where("leads")
        .groupBy(*KEY)
        .agg(*exprs("min_by(row, to_json(row)) AS row"))
    )
    return unwrap_rows(
        rows.where("leads IS NULL").select("row").union(deduplicated.select("row"))
    )


def link_similar_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Return edges (node, other) connecting distinct ``fingerprint`` values within ``max_bits``.

    The trees are broadcast if their measured size allows it, and are otherwise shuffled to the
    tasks that search them. Each task emits at most one edge per fingerprint, however dense the
    component is.
    """
    shard_exprs = ", ".join(
        f"xxhash64({mask_idx}, fingerprint & {mask}L)"
        for mask_idx, mask in enumerate(_shard_masks(max_bits))
    )
    sharded = fingerprints.selectExpr(
        f"explode(array({shard_exprs})) AS shard", "fingerprint"
    )
    tree_size = get_block_rows(fingerprints.sparkSession)
    partition_counts = (
        sharded.groupBy("shard")
        .count()
        .where("count > 1")
        .selectExpr("shard", f"ceil(count / {tree_size}) AS parts")
    )
    tree_inputs = (
        Lookup.computed(partition_counts, "shard")
        .join(sharded, "fingerprint")
        .groupBy("shard", expr("pmod(xxhash64(fingerprint), parts) AS part"))
        .agg(*exprs("sort_array(collect_list(fingerprint)) AS nodes"))
    )
    schema = "shard BIGINT, part BIGINT, nodes ARRAY<BIGINT>, edges ARRAY<BIGINT>"
    trees = Lookup.computed(map_batches(tree_inputs, _build_trees, schema), "shard")
    probes = trees.table.selectExpr("shard", "part AS own_part", "nodes AS probes")
    searches = trees.join(probes, "own_part").where("part <= own_part")
    return map_batches(
        searches.select("probes", "nodes", "edges"),
        lambda batches: _search_trees(batches, max_bits),
        "node BIGINT, other BIGINT",
    )


def _with_group_leaders(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the smallest key in its group as ``leader``."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    rows = add_text_columns(
        wrap_with_key(docs), col("text"), compute_fingerprints, "fingerprint BIGINT"
    )
    rows = materialize(rows.select("row.doc_id", *KEY, "fingerprint"))
    distinct = materialize(
        rows.groupBy("fingerprint").agg(
            *exprs("min(struct(id, digest)) AS first", "count(*) AS n")
        )
    )
    components = connected_components(
        link_similar_fingerprints(distinct, max_bits).distinct()
    )
    duplicates = materialize(
        distinct.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .where("component IS NOT NULL OR n > 1")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    leaders = duplicates.groupBy("component").agg(F.min("first").alias("leader"))
    with_leaders = Lookup.computed(leaders, "component").join(duplicates, "fingerprint")
    return (
        Lookup.computed(with_leaders.select("fingerprint", "leader"), "fingerprint")
        .join(rows, "id, digest", "left")
        .withColumn("leader", expr("coalesce(leader, struct(id, digest))"))
    )


def _shard_masks(max_bits: int) -> list[int]:
    """Return a signed bitmask for each pair of the ``max_bits + 2`` bit blocks."""
    blocks = [
        sum(1 << bit for bit in range(n, 64, max_bits + 2)) for n in range(max_bits + 2)
    ]
    masks = [left | right for left, right in combinations(blocks, 2)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        fingerprints, offsets = flatten_lists(batch["nodes"])
        nodes, edges = bk_trees.build_trees(fingerprints, offsets)
        yield [
            batch["shard"],
            batch["part"],
            to_list_array(nodes, offsets),
            to_list_array(edges, offsets),
        ]


def _search_trees(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[list]:
    for batch in batches:
        nodes, offsets = flatten_lists(batch["nodes"])
        forest = bk_trees.BKForest(nodes, flatten_lists(batch["edges"])[0], offsets)
        probes, probe_offsets = flatten_lists(batch["probes"])
        tree_idx = offsets_to_parent_indices(probe_offsets)
        fingerprints = np.union1d(nodes, probes)
        parent = np.arange(len(fingerprints))
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            chunk = slice(start, start + _PROBE_BATCH_SIZE)
            endpoints = forest.within(radius, probes[chunk], tree_idx[chunk])
            union(
                parent,
                *(np.searchsorted(fingerprints, endpoint) for endpoint in endpoints),
            )
        has_parent = parent != np.arange(len(fingerprints))
        yield [
            fingerprints[has_parent],
            fingerprints[find_roots(parent, np.flatnonzero(has_parent))],
        ]
