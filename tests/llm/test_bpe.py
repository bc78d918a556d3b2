import hashlib
import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strandgate.llm import bpe, queries
from strandgate.llm.batches import flatten_bytes
from strandgate.llm.transducer import Lexicon, compile_lexicon
from strandgate.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_documents,
)
from tests.support import assert_same_rows


def get_tokenizer_path(name="word_bpe_49k.json"):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@cache
def vocabulary():
    return Vocabulary(get_tokenizer_path())


def build_lexicon(folder, entries):
    (folder / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(str(folder / "lexicon"))


@pytest.fixture(scope="module")
def lexicon(tmp_path_factory):
    words = ["the", "there", "'s", "é", *vocabulary().special_ids]
    entries = {word.encode(): library().encode(word).ids for word in words}
    return build_lexicon(tmp_path_factory.mktemp("lexicon"), entries)


def assert_matches_reference_tokenizer(texts, lexicon):
    token_ids = bpe.encode_texts(pa.array(texts, pa.string()), vocabulary(), lexicon)
    expected_ids = [
        library().encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert token_ids.to_pylist() == expected_ids
    expected_texts = [
        library().decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]
    assert bpe.decode_ids(token_ids, vocabulary()).to_pylist() == expected_texts


def test_transducer_matches_only_lexicon_words(tmp_path):
    rng = random.Random(0)
    words = sorted(set(generate_text(0, 900).split()) | {"a", "an", "ane", ""})
    entries = {
        word.encode(): rng.choices(range(4), k=rng.randint(1, 4))
        for word in words[1::2]
    }
    token_ids, word_indices = build_lexicon(tmp_path, entries).look_up(
        *flatten_bytes(pa.array(words))
    )
    for i, word in enumerate(words):
        assert token_ids[np.equal(word_indices, i)].tolist() == entries.get(
            word.encode(), []
        )


def test_transducer_shares_suffix_states(tmp_path):
    stems = {"walk": 1, "talk": 2, "jump": 3}
    suffixes = {"ing": 7, "ed": 8}
    entries = {
        f"{stem}{suffix}".encode(): [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    # Expected states: the root, three each for "-alk" and "-ump", end of stem, three for the
    # suffixes, end of word and the final state.
    assert build_lexicon(tmp_path, entries).state_count == 13


EDGE_CASE_TOKENS = "<|endoftext|> <|ENDOFTEXT|> 'S 'll The Σ İ e\u0301 ﬁ ½ 12".split()
WHITESPACE_CHARS = list(" \n\x1c\x85\xa0 \u200b\u3000")


@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_TOKENS + WHITESPACE_CHARS) | st.text(max_size=4)
        ).map("".join)
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_arbitrary_text_matches_reference_tokenizer(lexicon, texts):
    assert_matches_reference_tokenizer(texts, lexicon)


def test_latin_characters_and_long_words_match_reference_tokenizer(lexicon):
    texts = [
        f"{char} a{char}a !{char}! {char}{char}" for char in map(chr, range(0x260))
    ]
    texts += ["a" * size for size in (63, 64, 65, 20_001)] + [
        generate_text(1, 3000).replace(" ", "")
    ]
    assert_matches_reference_tokenizer(texts, lexicon)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word-end"):
        Vocabulary(get_tokenizer_path("byte_bpe_50k.json"))


def compute_digests(doc_id, text):
    token_ids = library().encode(text or "", add_special_tokens=False).ids
    hash_inputs = " ".join(map(str, token_ids)), library().decode(
        token_ids, skip_special_tokens=False
    )
    return (
        doc_id,
        len(token_ids),
        *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
    )


def test_bpe_round_trip_handles_edge_case_rows(spark, sample, tmp_path):
    rows = [
        *make_edge_case_rows(),
        (1, "a<|endoftext|>b"),
        *read_rows(sample, "documents", "doc_id", "text"),
    ]
    result_df = queries.bpe_round_trip(spark, write_documents(tmp_path, rows))
    assert_same_rows(result_df, [compute_digests(*row) for row in rows])


def test_empty_table(spark, tmp_path):
    assert queries.bpe_round_trip(spark, write_documents(tmp_path, [])).isEmpty()
