import pyarrow as pa

import corpus_pipeline
from strandgate.llm import queries
from strandgate.runtime import scratch_table
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_text,
    write_documents,
    write_table,
)
from tests.llm.test_bpe import compute_digests
from tests.support import assert_same_rows

BANNER = generate_text("banner", 12)
ITEM = generate_text("item", 30)
CLEAN_DOCS = [
    (n, f"{generate_text(n, 60)}\n{generate_text(-n - 1, 40)}") for n in range(30)
]
# Synthetic low-quality documents.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 60).replace(" ", "$$$ ")) for n in range(30, 40)
]
INJECTED_DOCS = [
    (40, CLEAN_DOCS[0][1]),
    (41, CLEAN_DOCS[1][1].replace("\n", " ")),
    (42, f"{BANNER}\n{generate_text(42, 50)}"),
    (43, f"{BANNER}!\n{generate_text(43, 50)}"),
    (44, f"{generate_text(44, 50)} {ITEM} {generate_text(45, 50)}"),
]


def write_inputs(folder, rows):
    labelled_ids = [doc_id for doc_id, _ in rows[:40:2]]
    labels = pa.array([int(doc_id < 30) for doc_id in labelled_ids], pa.int32())
    write_table(
        folder, "labels", doc_id=pa.array(labelled_ids, pa.int64()), quality=labels
    )
    write_table(folder, "benchmark", item_id=[1], text=[ITEM])
    return write_documents(folder, rows)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    folder = write_inputs(
        tmp_path,
        CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS + make_edge_case_rows()[:-1],
    )
    docs = queries.read_table(spark, folder, "documents")
    schema = docs.schema
    ids_by_stage = [{row.doc_id for row in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch_table(stage(spark, docs, folder))
        ids_by_stage.append({row.doc_id for row in docs.collect()})
        assert docs.schema == schema
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{*range(30, 40), 9000, 9001, 9002}, {40}, {41}, {44}]

    output_rows = docs.collect()
    assert {row[name] for row in output_rows for name in COLLIDING_COLUMN_NAMES} == {
        "own"
    }
    assert all(row.n_chars == len(row.text) for row in output_rows)
    assert {*CLEAN_DOCS, INJECTED_DOCS[2], (43, generate_text(43, 50))} < {
        row[:2] for row in output_rows
    }
    assert [row.doc_id for row in output_rows].count(9003) == 1
    tokens = corpus_pipeline.tokenize(spark, docs, folder).drop("token_ids")
    assert_same_rows(tokens, [compute_digests(*row[:2]) for row in output_rows])


def test_downstream_stages_handle_null_and_blank_texts(spark, tmp_path):
    folder = write_inputs(tmp_path, make_edge_case_rows()[:3])
    docs = queries.read_table(spark, folder, "documents")
    counts = [
        stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert counts == [3, 1, 3, 3]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path, [])).isEmpty()
