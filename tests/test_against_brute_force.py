"""Compare every query that has an exact result, row by row, with a brute-force Python reference."""

from functools import cache

import pytest

from strandgate.queries import all_queries
from strandgate.sources.builtin_schemas import DESCRIPTORS
from tests.brute_force import (
    InMemoryTables,
    catalog,
    intervals,
    runs,
    sequences,
    specs,
    storage,
    tabular,
    tracks,
    variants,
)
from tests.support import (
    LARGE_INPUT_CONF,
    QueryResults,
    assert_same_rows,
    schema_rows,
    write_tables,
)

QUERIES = all_queries()
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (
        catalog,
        storage,
        tabular,
        intervals,
        sequences,
        variants,
        specs,
        tracks,
        runs,
    )
    for name in QUERIES
    if hasattr(module, name)
}
# Free-text columns are excluded from the comparison; the format-specific tests cover them.
FREE_TEXT_COLUMNS = {
    "fastq_file_check": ["message"],
    "interval_file_check": ["message"],
    "patch_payloads": ["payload"],
    "spec_error_report": ["reason"],
    "stored_content_errors": ["detail"],
    "tabular_error_summary": ["notes", "description"],
    "tabular_errors_capped": ["note"],
}
load = cache(InMemoryTables)


def assert_matches_reference(actual, name, folder):
    expected = list(REFERENCE_IMPLEMENTATIONS[name](load(folder)))
    assert_same_rows(actual.drop_columns(FREE_TEXT_COLUMNS.get(name, [])), expected)
    return expected


def get_selected_queries(request):
    """Return the query names of the selected tests that use the requesting fixture."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    return [test.callspec.params["name"] for test in tests]


@pytest.fixture(scope="module")
def on_sample(request, sample_result):
    return sample_result.start(get_selected_queries(request))


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    session_conf = {**LARGE_INPUT_CONF, "spark.sql.session.timeZone": "Asia/Kathmandu"}
    return QueryResults(spark, awkward, session_conf).start(
        get_selected_queries(request)
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("empty"), table_schemas=schema_rows(DESCRIPTORS)
    )
    return QueryResults(spark, folder).start(get_selected_queries(request))


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_matches_reference_on_sample_tables(on_sample, name):
    assert_matches_reference(on_sample(name), name, on_sample.folder)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_matches_reference_on_edge_cases_with_large_input_conf(on_awkward, name):
    expected = assert_matches_reference(on_awkward(name), name, on_awkward.folder)
    assert expected, "the awkward tables should give every query work"


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_matches_reference_without_submissions(on_empty, name):
    assert_matches_reference(on_empty(name), name, on_empty.folder)
