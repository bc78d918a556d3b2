import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandgate.llm import latent, queries
from strandgate.llm.benchmark_items import LeakRule, parse_items
from strandgate.llm.decontamination import SearchConfig, find_contamination
from strandgate.llm.leak_search import CandidateFilter
from strandgate.llm.word_hashes import hash_words
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, read_rows

BENCHMARK_ITEMS = [(n, generate_text(f"item {n}", 14 + n % 60)) for n in range(400)]


def benchmark(spark, rows, schema="item_id BIGINT, text STRING"):
    return spark.createDataFrame(rows, schema)


def replace_every_nth_word(text, step):
    return " ".join(
        "new" if n % step == 1 else word for n, word in enumerate(text.split())
    )


def pad_with_random_text(text, seed):
    return f"{generate_text(f'before {seed}', seed % 97)} {text} {generate_text(f'after {seed}', seed % 89)}"


def get_leaked_items(results):
    return {
        row.doc_id: [leak.item_id for leak in row.leaks]
        for row in results
        if row.contaminated
    }


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        previous_row, row = row, [0]
        for n, right_item in enumerate(right):
            row.append(
                previous_row[n] + 1
                if left_item == right_item
                else max(row[n], previous_row[n + 1])
            )
    return row[-1]


def make_benchmark_item(text):
    return parse_items(
        pa.table({"item_id": [1], "text": [text], "answer": [""]}), LeakRule()
    )[0]


def hashed(text):
    return hash_words(pa.array([text]))[0]


def max_leaked_words(section, doc_hashes):
    """Return the section's largest word overlap with any window that meets the leak rule, or 0."""
    section_words = section.words.tolist()
    doc_words = doc_hashes.tolist()
    overlaps = [0]
    for start in (n for n, word in enumerate(doc_words) if word in section_words):
        window = doc_words[start : start + len(section_words) * 3 // 2]
        clause_overlaps = [
            (lcs_length(section_words[a:b], window), b - a) for a, b in section.clauses
        ]
        reordered_overlap = sum(n for n, size in clause_overlaps if 2 * n >= size)
        overlap = max(
            lcs_length(section_words, window),
            min(reordered_overlap, sum(w in section_words for w in window)),
        )
        answer_confirmed = section.item.is_answered(
            doc_hashes, start
        ) and section.is_varied(np.uint64(window))
        if (
            overlap >= section.as_copy
            or answer_confirmed
            and overlap >= section.as_rewording
        ):
            overlaps.append(overlap)
    return max(overlaps)


word_strategy = st.sampled_from([*"abcdefg", "a,", "b."])
text_strategy = st.lists(word_strategy, min_size=4, max_size=45).map(" ".join)


@given(text_strategy, text_strategy)
@settings(deadline=None, database=None)
def test_bit_parallel_lcs_matches_dynamic_programming(item, text):
    for section in make_benchmark_item(item).sections():
        best_leak = section.best_leak(hashed(text), 0, 99) or (0,)
        assert best_leak[0] == max_leaked_words(section, hashed(text))


def test_distributed_svd_approximates_exact_svd(spark):
    texts = [
        " ".join(random.Random(n).choices(generate_text(n % 6, 25).split(), k=64))
        for n in range(90)
    ]
    splits = texts[:45], texts[45:]
    docs_df, benchmark_df = (
        documents(spark, list(enumerate(split))).select("text") for split in splits
    )
    space, count = latent.fit_idf(
        docs_df, latent.fit_latent_space(docs_df, benchmark_df, 6, 999).slots
    )
    basis, singular_values = latent.truncated_svd(
        docs_df, benchmark_df, space, count, 6, 999
    )
    passage_matrix = space.passages(*hash_words(pa.array(texts))).normalised()
    dense_matrix = passage_matrix.times(np.eye(len(basis), dtype=np.float32))
    exact_values = np.linalg.svd(dense_matrix, compute_uv=False)[:6]
    assert (
        count == 90
        and ((dense_matrix @ basis) ** 2).sum() > 0.99 * (exact_values**2).sum()
    )
    assert singular_values == pytest.approx(exact_values, rel=0.02)


def test_flags_copies_and_paraphrases_but_not_clean_documents(spark):
    copies = [
        (n, pad_with_random_text(text.upper().replace(" ", ",— "), n))
        for n, text in BENCHMARK_ITEMS
    ]
    paraphrases = [
        (1000 + n, pad_with_random_text(replace_every_nth_word(text, 5), n))
        for n, text in BENCHMARK_ITEMS
        if n % 60 > 3
    ]
    short_quotes = [
        (2000 + n, pad_with_random_text(" ".join(text.split()[-6:]), n))
        for n, text in BENCHMARK_ITEMS
    ]
    reordered = [
        (3000 + n, " ".join(sorted(text.split()))) for n, text in BENCHMARK_ITEMS
    ]
    docs_df = documents(
        spark, copies + paraphrases + short_quotes + reordered + make_edge_case_rows()
    )
    edge_case_items = [
        (900, None),
        (901, ""),
        (902, "the"),
        (None, None),
        BENCHMARK_ITEMS[0],
    ]
    results = find_contamination(
        docs_df, benchmark(spark, BENCHMARK_ITEMS + edge_case_items)
    ).collect()
    leaks_by_doc = get_leaked_items(results)
    assert len(results) == docs_df.count() and {row.row for row in results} == {"own"}
    assert all(
        item_ids == [doc_id % 1000] and doc_id < 2000
        for doc_id, item_ids in leaks_by_doc.items()
    )
    assert all(doc_id in leaks_by_doc for doc_id, _ in copies)
    assert np.mean([doc_id in leaks_by_doc for doc_id, _ in paraphrases]) >= 0.97


def test_answer_or_long_quote_confirms_partial_match_in_any_block(spark):
    question = generate_text("question", 30)
    answer = "forty two"
    items = [
        (1, question, answer),
        (None, BENCHMARK_ITEMS[20][1], None),
        (3, BENCHMARK_ITEMS[30][1], None),
    ]
    benchmark_df = benchmark(spark, items, "item_id BIGINT, text STRING, answer STRING")
    partial_match = replace_every_nth_word(question, 2)
    docs = [
        (1, f"{partial_match} so {answer}"),
        (2, partial_match),
        (3, f"{BENCHMARK_ITEMS[20][1]} {BENCHMARK_ITEMS[30][1]}"),
    ]
    docs.append((4, pad_with_random_text(" ".join(question.split()[5:19]), 4)))
    config = SearchConfig(
        block_bytes=300, held_blocks=1, gate=CandidateFilter(min_share=0.2)
    )
    results = find_contamination(documents(spark, docs), benchmark_df, config).collect()
    assert get_leaked_items(results) == {1: [1], 3: [None, 3], 4: [1]}


def test_detects_quote_at_every_offset_of_long_item(spark):
    items = [
        (size, generate_text(f"long item {size}", size)) for size in (33, 40, 64, 100)
    ]
    quotes = [
        (size, " ".join(text.split()[start : start + length]))
        for size, text in items
        for length in (13, 22)
        for start in range(size - length + 1)
    ]
    docs_df = documents(
        spark,
        [(n, pad_with_random_text(quote, n)) for n, (_, quote) in enumerate(quotes)],
    )
    leaks_by_doc = get_leaked_items(
        find_contamination(docs_df, benchmark(spark, items)).collect()
    )
    assert len(leaks_by_doc) == len(quotes)
    assert leaks_by_doc == {n: [item_id] for n, (item_id, _) in enumerate(quotes)}


def test_detects_leaks_in_padded_text_with_large_benchmark(spark):
    short_items = [(n, generate_text(f"short {n}", 6 + n % 7)) for n in range(200)]
    long_items = [
        (n, generate_text(f"large {n}", 15 + n % 45)) for n in range(200, 4000)
    ]
    quotes = [(n, " ".join(text.split()[2:15])) for n, text in long_items[:200]]
    paraphrases = [
        (n, replace_every_nth_word(text, 5)) for n, text in long_items[200:400]
    ]
    injected_leaks = short_items + quotes + paraphrases
    docs_df = documents(
        spark, [(n, pad_with_random_text(text, n)) for n, text in injected_leaks]
    )
    leaks_by_doc = get_leaked_items(
        find_contamination(
            docs_df, benchmark(spark, short_items + long_items)
        ).collect()
    )
    assert sum(n in leaks_by_doc.get(n, []) for n, _ in injected_leaks) == len(
        injected_leaks
    )


def test_detects_match_spanning_full_window_at_every_offset(spark):
    words = [f"word{n}" for n in range(20)]
    gapped_match = " ".join(words[:6] + ["gap"] * 18 + words[6:12])
    docs_df = documents(
        spark, [(n, f"{generate_text(n, n)} {gapped_match}") for n in range(70)]
    )
    results = find_contamination(
        docs_df, benchmark(spark, [(1, " ".join(words))])
    ).collect()
    assert get_leaked_items(results) == {n: [1] for n in range(70)}


def test_matches_short_question_together_with_answer(spark):
    # The questions and answers are synthetic test data.
    answer = generate_text("long answer", 20)
    items = [(1, "Define zorbing.", answer), (2, "Capital of Zembla?", "Port Onhava")]
    benchmark_df = benchmark(spark, items, "item_id BIGINT, text STRING, answer STRING")
    texts = [
        f"Define zorbing. {answer}",
        "Capital of Zembla? The right answer is Port Onhava.",
        "define zorbing as the capital of Zembla",
        "Port Onhava",
    ]
    docs_df = documents(
        spark, [(n, pad_with_random_text(text, n)) for n, text in enumerate(texts, 30)]
    )
    assert get_leaked_items(find_contamination(docs_df, benchmark_df).collect()) == {
        30: [1],
        31: [2],
    }


def test_detects_items_in_scripts_without_spaces(spark):
    # The questions are synthetic test data.
    items = [
        (1, "小明有五个苹果，吃掉两个以后还剩几个？"),
        (2, "赤いノートは机の上に何冊ありますか"),
    ]
    docs = [(n, f"今天的练习{text}请写出答案") for n, text in items] + [
        (3, "小明今天没有吃苹果")
    ]
    results = find_contamination(
        documents(spark, docs), benchmark(spark, items)
    ).collect()
    assert get_leaked_items(results) == {1: [1], 2: [2]}


def test_detects_short_items_and_reordered_clauses_but_ignores_shared_names(spark):
    # The questions and texts are synthetic test data.
    items = [
        "Who wrote Pale Fire?",
        "Define zorbing.",
        "A farmer has 48 eggs, she sells 15 of them at the market, and then she gives 9 to her"
        " neighbour. How many eggs does she have left?",
        "กรุงเทพมหานครเป็นเมืองหลวงของประเทศอะไรในเอเชียตะวันออกเฉียงใต้",
    ]
    texts = [
        "ask them: who wrote Pale Fire?",
        "a word. Define zorbing!",
        "How many eggs does she still have? She gives 9 to a neighbour after she sells 15 of them"
        " at the local market; the farmer had 48 eggs.",
        f"คำถาม{items[3]}ตอบ",
        "วันนี้ฝนตกหนักในกรุงเทพมหานครเป็นเวลานานมาก",
        "nobody can define zorbing, or knows who wrote it by a pale fire",
    ]
    docs_df = documents(
        spark, [(n, pad_with_random_text(text, 40 + n)) for n, text in enumerate(texts)]
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, [*enumerate(items), *BENCHMARK_ITEMS[10:200]])
    )
    assert get_leaked_items(result_df.collect()) == {n: [n] for n in range(4)}


def test_latent_search_has_high_recall_against_brute_force(spark):
    rng, items, texts = random.Random(0), [], []
    for item_id in range(2000):
        clauses = [
            generate_text(f"{item_id} {n}", rng.randint(5, 9))
            for n in range(rng.randint(3, 5))
        ]
        items.append((item_id, ", ".join(clauses)))
        words = " ".join(
            rng.sample(clauses, len(clauses)) if item_id % 2 else clauses
        ).split()
        perturbed_words = (
            word if rng.random() > item_id % 6 / 10 else "new" for word in words
        )
        texts.append(pad_with_random_text(" ".join(perturbed_words), item_id % 40))
    texts = list(enumerate(texts[:120]))
    expected_ids = {
        n
        for n, text in texts
        if any(
            max_leaked_words(section, hashed(text))
            for section in make_benchmark_item(items[n][1]).sections()
        )
    }

    def find_contaminated_ids(candidate_filter):
        docs_df = documents(spark, texts)
        benchmark_df = benchmark(spark, items)
        return set(
            get_leaked_items(
                find_contamination(
                    docs_df, benchmark_df, SearchConfig(gate=candidate_filter)
                ).collect()
            )
        )

    quoted_ids = find_contaminated_ids(CandidateFilter(min_cosine=2))
    retrieved_ids = find_contaminated_ids(CandidateFilter())
    paraphrase_only_ids = expected_ids - quoted_ids
    assert len(paraphrase_only_ids) > 50 and retrieved_ids <= expected_ids | quoted_ids
    assert len(paraphrase_only_ids & retrieved_ids) >= 0.95 * len(paraphrase_only_ids)


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS[:3])
    ).isEmpty()
    assert (
        not find_contamination(
            documents(spark, BENCHMARK_ITEMS[:1]), benchmark(spark, [])
        )
        .first()
        .leaks
    )


def test_benchmark_leaks_matches_substring_search(spark, sample):
    def read_normalised_texts(table_name, id_column):
        rows = read_rows(sample, table_name, id_column, "text")
        return [(n, " ".join(re.findall(r"[^\W_]+", text.lower()))) for n, text in rows]

    items = sorted(read_normalised_texts("benchmark", "item_id"))
    docs = read_normalised_texts("documents", "doc_id")
    matches_by_doc = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in docs
    }
    expected = {
        doc_id: item_ids for doc_id, item_ids in matches_by_doc.items() if item_ids
    }
    assert (
        expected
        and get_leaked_items(queries.benchmark_leaks(spark, sample).collect())
        == expected
    )
