"""Byte-pair encoding (BPE) with a precomputed lexicon of the corpus's frequent words.

Frequent words are encoded once and compiled into a finite-state transducer. Tasks memory-map that
file, look up most token ids in it, and run the exact BPE merges only for words missing from it.
"""

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandgate.llm.batches import (
    add_text_columns,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    ranges,
    split_words,
    map_text_slices,
    sanitize_utf8,
)
from strandgate.llm.sampling import most_frequent
from strandgate.llm.transducer import Lexicon, compile_lexicon
from strandgate.llm.vocabulary import Vocabulary
from strandgate.runtime import make_temp_path
from strandgate.sources.filesystem import Folder

# Words are deduplicated within a slice, so larger slices save work.
_SLICE_BYTES = 4 << 20
_MAX_ENTRY_BYTES = 48


def build_lexicon(docs: DataFrame, vocabulary: Vocabulary, size: int = 50_000) -> str:
    """Compile a lexicon from the words in the ``size`` most frequent whitespace-delimited runs.

    The file is written to the shared folder, from which Spark distributes it to every executor,
    including those added later. Returns the file name to pass to ``encode``.
    """

    def count_runs(texts: pa.Array) -> list[pa.Array]:
        return split_words(texts)[0].value_counts().flatten()

    repeated_runs = (
        map_text_slices(
            docs,
            sanitize_utf8("text"),
            count_runs,
            "run STRING, uses BIGINT",
            4 * _SLICE_BYTES,
        )
        .where(f"octet_length(run) <= {_MAX_ENTRY_BYTES}")
        .groupBy("run")
        .agg(F.sum("uses").alias("uses"))
        .where("uses > 1")
    )
    top_runs = most_frequent(repeated_runs, size, "run", "uses")
    run_words = (
        vocabulary.words(top_runs.toArrow()["run"].combine_chunks())
        .flatten()
        .to_pylist()
    )
    words = sorted(set(run_words) - set(vocabulary.special_ids))
    ids, word_indices = vocabulary.merge(*flatten_bytes(pa.array(words, pa.string())))
    entries = dict(
        zip(
            words,
            to_list_array(*_group_by_word(ids, word_indices, len(words))).to_pylist(),
        )
    )
    entries |= {token: [token_id] for token, token_id in vocabulary.special_ids.items()}

    spark = docs.sparkSession
    file_name = f"lexicon-{uuid.uuid4().hex}.fst"
    folder = Folder(spark, make_temp_path(spark, "lexicon"))
    folder.create(
        file_name,
        compile_lexicon({word.encode(): ids for word, ids in entries.items()}),
    )
    spark.sparkContext.addFile(f"{folder.uri}/{file_name}")
    return file_name


def encode(docs: DataFrame, vocabulary: Vocabulary, lexicon_file: str) -> DataFrame:
    """Tokenize ``text``, adding its ``token_ids`` and the text ``decoded`` from those ids.

    Both match the output of the ``tokenizers`` library without adding or skipping special tokens,
    regardless of the lexicon's contents. Null text is treated as empty and invalid UTF-8 as U+FFFD.
    Rows are encoded independently, including duplicates, and existing columns with either name are
    replaced. Texts are never truncated, and empty input gives empty output.
    """

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = encode_texts(texts, vocabulary, Lexicon(SparkFiles.get(lexicon_file)))
        return [ids, decode_ids(ids, vocabulary)]

    output_schema = "token_ids ARRAY<INT>, decoded STRING"
    return add_text_columns(
        docs, sanitize_utf8("text"), round_trip, output_schema, _SLICE_BYTES
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon) -> pa.Array:
    """Return the token ids of each text."""
    runs, run_offsets = split_words(texts)
    runs = runs.dictionary_encode()
    run_words = vocabulary.words(runs.dictionary)
    words = run_words.flatten().dictionary_encode()

    hit_ids, hit_indices = lexicon.look_up(*flatten_bytes(words.dictionary))
    miss_indices = np.flatnonzero(
        np.bincount(hit_indices, minlength=len(words.dictionary)) == 0
    )
    merged_ids, merged_indices = vocabulary.merge(
        *flatten_bytes(words.dictionary.take(miss_indices))
    )
    ids, offsets = _group_by_word(
        np.concatenate([hit_ids, merged_ids]),
        np.concatenate([hit_indices, miss_indices[merged_indices]]),
        len(words.dictionary),
    )
    # Expand the token ids from distinct words to distinct runs, then from runs to texts.
    for indices, bounds in (
        (words.indices, run_words.offsets.to_numpy()),
        (runs.indices, run_offsets),
    ):
        starts = offsets[indices.to_numpy()]
        sizes = np.diff(offsets)[indices.to_numpy()]
        ids = ids[ranges(starts, sizes)]
        offsets = sizes_to_offsets(sizes)[bounds]
    return to_list_array(ids, offsets)


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of ids into space-separated tokens, keeping end-of-word markers."""
    offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
    return pc.binary_join(
        to_list_array(vocabulary.tokens.take(ids.flatten()), offsets), " "
    )


def _group_by_word(
    ids: np.ndarray, word_indices: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    grouped_ids = ids[np.argsort(word_indices, kind="stable")].astype(np.int32)
    return grouped_ids, sizes_to_offsets(np.bincount(word_indices, minlength=num_words))
