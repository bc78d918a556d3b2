import re

import pytest

from strandgate.llm import licences, queries
from strandgate.llm.licence_templates import Template
from tests.llm.corpus import documents, make_edge_case_rows, read_rows, write_documents
from tests.support import assert_same_rows

LICENCE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def match_licences_by_brute_force(doc_id, text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in LICENCE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = sorted(start for start, _ in matches) or [None]
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), starts[0], starts[-1], labels


def test_base_phrase_scan_matches_brute_force(spark, sample, tmp_path):
    texts = [
        "CC-BY",
        "cc cc by by_cc\nBY",
        "ends in cc",
        "by the next",
        "all rights réserved",
    ]
    texts += [
        "accc by",
        "©all rights reserved",
        "ALL, RIGHTS... RESERVED general\0public license",
    ]
    rows = [
        *enumerate(texts, 5000),
        *make_edge_case_rows(),
        *read_rows(sample, "documents", "doc_id", "text"),
    ]
    results = queries.licence_scan(spark, write_documents(tmp_path, rows)).collect()
    assert_same_rows(
        [row[:6] for row in results],
        [match_licences_by_brute_force(*row) for row in rows],
    )
    for row in results:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_requires_key_phrases_at_expected_positions(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "apache license 2.0",
        "Apache License, Version 1.1",
        "the Apache License is not what you get with release 2.0",
        "under the GNU General Public License, version 3",
    ]
    scanned_df = licences.scan_licences(
        documents(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    full_match, partial_match, wrong_version, distant_phrases, gpl = (
        row.notices for row in scanned_df.collect()
    )
    assert [(notice.label, notice.score) for notice in full_match] == [
        ("apache-2.0", 1.0)
    ]
    assert partial_match[0].label == "apache-2.0" and 0 < partial_match[0].score < 1
    assert wrong_version == distant_phrases == []
    assert {notice.label for notice in gpl} == {"gpl", "gpl-3.0"}


def test_custom_templates_and_empty_table(spark):
    templates = [Template("house", "for {house use} only")]
    assert licences.scan_licences(documents(spark, []), templates).isEmpty()
    notices = (
        licences.scan_licences(documents(spark, [(1, "a b house use")]), templates)
        .first()
        .notices
    )
    assert [(notice.start, notice.label) for notice in notices] == [(2, "house")]
    with pytest.raises(ValueError, match="key phrases"):
        licences.scan_licences(documents(spark, []), [Template("vague", "no braces")])
