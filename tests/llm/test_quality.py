import math
import random
import re
import zlib
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from strandgate.llm import quality, queries
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_documents,
    write_table,
)

# Synthetic low-quality data: every fifth text is uppercased, with exclamation marks added.
TEXTS = [
    generate_text(n, 50) if n % 5 else generate_text(n, 50).upper().replace(" ", "!! ")
    for n in range(100)
]
LABELS = [(n, int(n % 5 > 0)) for n in range(60)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, quality INT")


@pytest.fixture(scope="module")
def ranker(spark):
    edge_case_labels = [(None, 1), (61, None), (62, 0), (62, 1), (1, 1), (777, 0)]
    docs = documents(spark, [*enumerate(TEXTS), *make_edge_case_rows()])
    return quality.fit_ranker(docs, labels(spark, LABELS + edge_case_labels))


def test_held_out_accuracy(spark, sample):
    true_labels = dict(read_rows(sample, "labels", "doc_id", "quality"))
    rows = queries.quality_ranking(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    results = []
    for flip in (0, 1):
        folder = write_documents(tmp_path / str(flip), list(enumerate(TEXTS)))
        targets = [
            label ^ (flip and zlib.crc32(str(n).encode()) % 3 == 1)
            for n, label in LABELS
        ]
        write_table(folder, "labels", doc_id=range(len(targets)), quality=targets)
        results.append(sorted(queries.quality_ranking(spark, folder).collect()))
    assert results[0] == results[1]


def test_pairwise_fit_recovers_true_weights():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.standard_normal((50_000, 3))
    first_wins = rng.random(50_000) < 1 / (1 + np.exp(-differences @ true_weights))
    features = np.vstack([np.zeros(3), differences])
    indices = np.arange(1, 50_001)
    weights = quality.fit_pairwise_weights(
        features, indices * first_wins, indices * ~first_wins, 1e-6
    )
    assert weights == pytest.approx(true_weights, abs=0.06)


def reference_features(text):
    content = text.encode()
    words = content.split()
    class_counts = [
        sum(map(content.count, byte_class)) for byte_class in quality._BYTE_CLASSES
    ]
    pairs = list(pairwise(words))
    ratios = [
        count / len(content)
        for count in (len(content) - sum(class_counts), *class_counts)
    ]
    repeat_counts = sum(left == right for left, right in pairs), len(pairs) - len(
        set(pairs)
    )
    ratios += [count / len(words) for count in repeat_counts]
    buckets = [
        xxhash.xxh32_intdigest(bigram) % 64
        for bigram in re.findall(rb"(?=([a-z]{2}))", content)
    ]
    bigram_freqs = [
        (buckets.count(n) + 100 / 64) / (len(buckets) + 100) for n in range(64)
    ]
    length_features = math.log1p(len(content) / len(words)), len(words) ** -0.5
    return np.array(
        [
            *ratios,
            *map(math.sqrt, ratios),
            *length_features,
            *map(math.sqrt, bigram_freqs),
        ]
    )


def test_features_loss_and_threshold_match_reference(spark, ranker):
    texts = [*TEXTS, "so so so so, 12 é\n"]
    features = np.array([reference_features(text) for text in texts])
    assert quality.extract_text_features(pa.array(texts)) == pytest.approx(features)

    pairs = [
        (positive, negative) for positive in (1, 2, 3, 4) for negative in (0, 5, 100)
    ]
    weights = quality.fit_pairwise_weights(features, *np.array(pairs).T, penalty=0.01)
    differences = [
        features[positive] - features[negative] for positive, negative in pairs
    ]
    gradient = sum(diff / (1 + math.exp(diff @ weights)) for diff in differences) / len(
        pairs
    )
    assert gradient == pytest.approx(0.01 * weights, abs=1e-9)

    levels = [
        round(100 * (vector - ranker.centre) @ ranker.weights) for vector in features
    ]
    scored = quality.score_quality(
        documents(spark, list(enumerate(texts))), ranker, 0.3
    ).collect()
    threshold = sorted(levels)[int(0.3 * len(texts))]
    assert all(row.predicted == (levels[row.doc_id] >= threshold) for row in scored)


def test_garbled_texts_rank_below_originals(ranker):
    rng = random.Random(0)
    texts = [generate_text(f"unseen {n}", 80) for n in range(200)]
    garbled = [
        re.sub("[a-z]", lambda _: rng.choice(ascii_lowercase), text) for text in texts
    ]
    original_levels, garbled_levels = (
        ranker.levels(quality.extract_text_features(pa.array(t)))
        for t in (texts, garbled)
    )
    assert (original_levels > garbled_levels).all()


def test_threshold_adapts_to_distribution_shift(spark, ranker):
    shifted = [text.upper().replace(" ", "! ") for text in TEXTS]
    levels = ranker.levels(quality.extract_text_features(pa.array(shifted)))
    scored = quality.score_quality(
        documents(spark, list(enumerate(shifted))), ranker
    ).collect()
    threshold = sorted(levels)[int(ranker.poor_share[1] * len(levels))]
    assert threshold <= levels.max() < ranker.label_cut
    assert all(row.predicted == (levels[row.doc_id] >= threshold) for row in scored)


def test_features_are_independent_of_batching():
    texts = [text or "" for _, text in make_edge_case_rows()]
    unbatched = [quality.extract_text_features(pa.array([text]))[0] for text in texts]
    assert np.array_equal(quality.extract_text_features(pa.array(texts)), unbatched)


def test_edge_case_rows(spark, ranker):
    rows = [*enumerate(TEXTS), *make_edge_case_rows()]
    scored = quality.score_quality(documents(spark, rows), ranker).collect()
    assert len(scored) == len(rows) and {row.level for row in scored} == {"own"}
    predictions = {row.doc_id: row.predicted for row in scored}
    assert [predictions[n] for n in range(100)] == [n % 5 > 0 for n in range(100)]
    assert [predictions[n] for n in range(9000, 9006)] == [0, 0, 0, 1, 1, 1]


def test_rejects_rows_below_quantile_without_splitting_ties(spark, ranker):
    scored = quality.score_quality(
        documents(spark, list(enumerate(TEXTS))), ranker, 0.5
    ).collect()
    cutoff = min(row.quantile for row in scored if row.predicted)
    num_tied = sum(row.quantile == cutoff for row in scored)
    num_rejected = sum(not row.predicted for row in scored)
    assert (
        num_rejected == round(100 * cutoff)
        and num_rejected <= 50 < num_rejected + num_tied
    )


def test_without_labels_or_documents(spark, ranker):
    docs = documents(spark, list(enumerate(TEXTS)))
    untrained_ranker = quality.fit_ranker(docs, labels(spark, []))
    assert {
        row.score for row in quality.score_quality(docs, untrained_ranker).collect()
    } == {0.5}
    assert quality.score_quality(documents(spark, []), ranker).isEmpty()
