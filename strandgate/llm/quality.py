"""Document quality scoring learned from pairwise preferences (Bradley and Terry, 1952).

A document's utility is a linear function of its text features. The probability that one document
is preferred to another is the sigmoid of their utility difference. The labels also estimate the
low-quality fraction of the corpus, which sets the utility quantile used as the rejection threshold.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast

from strandgate.llm.batches import (
    add_text_columns,
    flatten_bytes,
    to_list_array,
    offsets_to_parent_indices,
    split_words,
    text_or_empty,
)
from strandgate.llm.sampling import sample_by_hash

# ASCII character classes whose frequencies are used as features. Other bytes share an extra class.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"|\t",
    b"#$%&*+/<=>@[\\]^_`{}~",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, byte_class in enumerate(_BYTE_CLASSES, 1) if byte in byte_class),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_BIGRAM_BUCKETS = 64
FEATURE_COUNT = 2 * (len(_BYTE_CLASSES) + 3) + 2 + _BIGRAM_BUCKETS

# Lowercase letter bigrams are hashed into buckets; all other byte pairs share an extra bucket.
_LETTERS = np.arange(ord("a"), ord("z") + 1, dtype=np.uint8)
_BIGRAM_TO_BUCKET = np.full((256, 256), _BIGRAM_BUCKETS, np.uint8)
_BIGRAM_TO_BUCKET[np.ix_(_LETTERS, _LETTERS)] = [
    [
        xxhash.xxh32_intdigest(bytes([first, second])) % _BIGRAM_BUCKETS
        for second in _LETTERS
    ]
    for first in _LETTERS
]
# Total pseudocount used to smooth the bigram distribution of short texts.
_PRIOR_PAIRS = 100
_PAIR_BATCH_SIZE = 1024
# Standard errors allowed between the low-quality fractions of the corpus and the labelled sample.
_WILSON_Z_SCORE = 4

# Utilities are quantised to hundredths and clipped to bound the size of their histogram.
_LEVELS_PER_UNIT = 100
_MAX_LEVEL = 10_000
_NO_WORDS_LEVEL = -2 * _MAX_LEVEL


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of character and word features per text, all zeros if it has no words."""
    num_texts = len(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    flat_indices = (
        np.repeat(np.arange(num_texts) * num_classes, sizes) + _BYTE_TO_CLASS[data]
    )
    class_counts = np.bincount(flat_indices, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )

    words, word_offsets = split_words(texts)
    word_counts = np.diff(word_offsets)
    word_rows = offsets_to_parent_indices(word_offsets)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    vocab_size = max(len(encoded.dictionary), 1)
    is_same_text = word_rows[1:] == word_rows[:-1]
    left = word_ids[:-1][is_same_text]
    right = word_ids[1:][is_same_text]
    bigram_rows = word_rows[1:][is_same_text]
    bigram_keys = np.sort((bigram_rows * vocab_size + left) * vocab_size + right)
    adjacent_repeats = np.bincount(bigram_rows[left == right], minlength=num_texts)
    repeated_bigrams = np.bincount(
        bigram_rows[1:][bigram_keys[1:] == bigram_keys[:-1]], minlength=num_texts
    )

    inv_word_counts = 1 / np.maximum(word_counts, 1)
    ratios = np.column_stack(
        [
            class_counts / np.maximum(sizes, 1)[:, None],
            adjacent_repeats * inv_word_counts,
            repeated_bigrams * inv_word_counts,
        ]
    )
    length_features = np.log1p(sizes * inv_word_counts), np.sqrt(inv_word_counts)
    features = np.column_stack(
        [ratios, np.sqrt(ratios), *length_features, _bigram_features(data, offsets)]
    )
    return features * (word_counts > 0)[:, None]


def _bigram_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the square roots of each text's smoothed, hashed letter bigram frequencies."""
    byte_rows = offsets_to_parent_indices(offsets)
    num_buckets = _BIGRAM_BUCKETS + 1
    buckets = _BIGRAM_TO_BUCKET.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    buckets[byte_rows[1:] != byte_rows[:-1]] = _BIGRAM_BUCKETS
    counts = np.bincount(
        byte_rows[1:] * num_buckets + buckets,
        minlength=(len(offsets) - 1) * num_buckets,
    )
    counts = counts.reshape(-1, num_buckets)[:, :-1] + _PRIOR_PAIRS / _BIGRAM_BUCKETS
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def scrambled(texts: pa.Array) -> pa.Array:
    """Replace a-z with random letters, seeded by the text so equal inputs give equal outputs."""
    scrambled_texts = []
    for text in texts.cast(pa.binary()).to_pylist():
        data = np.frombuffer(text, np.uint8)
        letters = np.random.default_rng(xxhash.xxh32_intdigest(text)).choice(
            _LETTERS, len(text)
        )
        scrambled_texts.append(
            np.where(data - _LETTERS[0] < len(_LETTERS), letters, data).tobytes()
        )
    return pa.array(scrambled_texts, pa.binary()).view(pa.string())


def fit_pairwise_weights(
    features: np.ndarray,
    pos_indices: np.ndarray,
    neg_indices: np.ndarray,
    penalty: float = 1e-3,
) -> np.ndarray:
    """Fit L2-regularised weights that minimise mean logistic loss on pairwise feature differences."""
    weights = np.zeros(features.shape[1])
    num_batches = len(pos_indices) // _PAIR_BATCH_SIZE + 1
    for _ in range(50):
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        for pos_batch, neg_batch in zip(
            np.array_split(pos_indices, num_batches),
            np.array_split(neg_indices, num_batches),
        ):
            differences = (features[pos_batch] - features[neg_batch]).astype(float)
            misrank_prob = _sigmoid(-differences @ weights)
            gradient -= differences.T @ misrank_prob / len(pos_indices)
            hessian += (
                (differences.T * (misrank_prob * (1 - misrank_prob)))
                @ differences
                / len(pos_indices)
            )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with threshold calibration from the training labels.

    ``poor_share`` bounds the low-quality fraction of texts that contain words. ``label_cut`` is
    the quantised utility threshold that best separates the labels.
    """

    centre: np.ndarray
    weights: np.ndarray
    label_cut: int = 0
    poor_share: tuple[float, float] = (0.0, 0.0)

    def levels(self, features: np.ndarray) -> np.ndarray:
        """Return utilities in integer hundredths. Texts without words rank below all others."""
        utility = ((features - self.centre) * self.weights).sum(axis=1)
        levels = np.rint(utility * _LEVELS_PER_UNIT).clip(-_MAX_LEVEL, _MAX_LEVEL)
        return np.where(features.any(axis=1), levels, _NO_WORDS_LEVEL).astype(np.int32)


def fit_ranker(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    num_pairs: int = 100_000,
) -> Ranker:
    """Fit a ranker on pairs that prefer a document with ``quality`` 1 to one with quality 0.

    Positive texts are also preferred to scrambled copies of themselves, so the model learns
    spelling even without labelled examples of misspelling. Training uses at most ``max_labelled``
    documents, sampled by a hash of ``doc_id`` and assumed to be representative of the corpus. Null
    labels, null IDs and IDs with conflicting labels are ignored. If either class is missing, as
    in an empty table, there are no pairs and all texts with words rank equally.
    """
    augmented, is_positive = _labelled_features(docs, labels, max_labelled)
    if is_positive.all() or not is_positive.any():
        return Ranker(np.zeros(FEATURE_COUNT), np.zeros(FEATURE_COUNT))
    features = augmented[::2]
    rng = np.random.default_rng(0)
    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    # Regularise the many bigram features, especially on small samples that could overfit to language.
    scale[-_BIGRAM_BUCKETS:] = max(5 / math.sqrt(len(is_positive)), 0.16)
    pos_indices, neg_indices = (
        2 * rng.choice(np.flatnonzero(mask), num_pairs)
        for mask in (is_positive, ~is_positive)
    )
    neg_indices[::4] = pos_indices[::4] + 1
    augmented /= scale
    scaled_ranker = Ranker(
        centre / scale, fit_pairwise_weights(augmented, pos_indices, neg_indices)
    )
    levels = map(
        scaled_ranker.levels,
        np.array_split(features, len(is_positive) // _PAIR_BATCH_SIZE + 1),
    )
    threshold = _find_best_threshold(np.concatenate(list(levels)), is_positive)
    weights = scaled_ranker.weights / scale
    return Ranker(
        centre,
        weights,
        threshold,
        _wilson_interval(np.sum(~is_positive), len(is_positive)),
    )


def score_quality(
    docs: DataFrame, ranker: Ranker, reject_fraction: float | None = None
) -> DataFrame:
    """Score each row's full ``text`` and add ``quantile``, ``score`` and ``predicted`` columns.

    ``quantile`` is the fraction of rows that rank strictly lower. The threshold is the utility at
    the ``reject_fraction`` quantile. By default, it is the threshold that best separates the
    labels, constrained by the ranker's bounds on the low-quality fraction. ``score`` is the
    probability of being preferred to a document at the threshold, and ``predicted`` is 1 when the
    score is at least 0.5.

    Identical texts get the same score, and all rows tied at the threshold are kept. Null and blank
    texts score about 0, long texts are never truncated, and empty input gives empty output.
    Existing columns with these three names are overwritten. No text is shuffled.
    """
    text_col = text_or_empty("text")
    ranked = add_text_columns(
        docs,
        text_col,
        lambda texts: [ranker.levels(extract_text_features(texts))],
        "level INT",
    )
    histogram = ranked.groupBy("level").count().toArrow().sort_by("level")
    levels, counts = (column.to_numpy() for column in histogram.columns)
    cdf = np.concatenate([[0], np.cumsum(counts)]) / max(counts.sum(), 1)
    blank_fraction = cdf[np.searchsorted(levels, -_MAX_LEVEL)]
    reject_bounds = [
        blank_fraction + (1 - blank_fraction) * bound for bound in ranker.poor_share
    ]
    if reject_fraction is None:
        reject_fraction = np.clip(
            cdf[np.searchsorted(levels, ranker.label_cut)], *reject_bounds
        )
    threshold = _threshold_for_share(reject_fraction, levels, cdf, ranker.label_cut)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        batch_levels = ranker.levels(extract_text_features(texts))
        scores = _sigmoid((batch_levels - threshold) / _LEVELS_PER_UNIT)
        return [
            cdf[np.searchsorted(levels, batch_levels)],
            scores,
            (scores >= 0.5).astype(np.int32),
        ]

    return add_text_columns(
        docs, text_col, score_batch, "quantile DOUBLE, score DOUBLE, predicted INT"
    )


def _wilson_interval(successes: int, trials: int) -> tuple[float, float]:
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * math.sqrt(
        successes * (trials - successes) / trials + z_squared / 4
    )
    return tuple(
        (successes + z_squared / 2 + sign * margin) / (trials + z_squared)
        for sign in (-1, 1)
    )


def _threshold_for_share(
    fraction: float, levels: np.ndarray, cdf: np.ndarray, target: int
) -> int:
    """Return the threshold nearest ``target`` that rejects as many rows as ``fraction`` allows."""
    num_rejected_levels = np.searchsorted(cdf, fraction, "right") - 1
    edges = np.concatenate([[_NO_WORDS_LEVEL], levels, [_MAX_LEVEL + 1]])
    return int(
        max(
            min(target, edges[num_rejected_levels + 1]),
            edges[num_rejected_levels] + 1,
            -_MAX_LEVEL,
        )
    )


def _labelled_features(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two feature rows (original, then scrambled) and a boolean label per sampled text."""
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    sample = sample_by_hash(
        mean_labels.where("quality IN (0, 1)"), max_labelled, "doc_id"
    )

    def build_feature_arrays(texts: pa.Array) -> list[pa.Array]:
        original = extract_text_features(texts)
        scrambled_bigrams = _bigram_features(*flatten_bytes(scrambled(texts)))
        augmented = np.hstack(
            [original, original[:, :-_BIGRAM_BUCKETS], scrambled_bigrams],
            dtype=np.float32,
        )
        return [
            to_list_array(
                augmented.ravel(), np.arange(len(texts) + 1) * augmented.shape[1]
            )
        ]

    labelled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    table = (
        add_text_columns(
            labelled_docs,
            text_or_empty("text"),
            build_feature_arrays,
            "features ARRAY<FLOAT>",
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("features").alias("features"))
        .where(f"array_max(slice(features, 1, {FEATURE_COUNT})) > 0")
        .toArrow()
    )
    order = np.argsort(table["doc_id"].to_numpy())
    augmented = np.empty((len(order), 2 * FEATURE_COUNT), np.float32)
    for row_index, features in zip(np.argsort(order), table["features"]):
        augmented[row_index] = features.values
    return augmented.reshape(-1, FEATURE_COUNT), table["quality"].to_numpy()[order] == 1


def _find_best_threshold(levels: np.ndarray, is_positive: np.ndarray) -> int:
    """Return the median of the thresholds that misclassify the fewest labelled documents."""
    thresholds = np.arange(levels.min(), levels.max() + 2)
    false_negatives, true_negatives = (
        np.searchsorted(np.sort(levels[mask]), thresholds)
        for mask in (is_positive, ~is_positive)
    )
    errors = false_negatives - true_negatives
    best_thresholds = thresholds[errors == errors.min()]
    return int(best_thresholds[len(best_thresholds) // 2])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -700, 700)))
