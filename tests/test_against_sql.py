"""Compare queries that have a SQL equivalent with DuckDB's results."""

import duckdb
import pytest

from strandgate.queries import (
    all_queries,
    catalog_sql,
    intervals_sql,
    sequences_sql,
    storage_sql,
    streams_sql,
    tabular_sql,
    variants_sql,
)
from strandgate.sources.tables import SCHEMAS
from tests.support import assert_same_rows

SQL_MODULES = (
    catalog_sql,
    intervals_sql,
    sequences_sql,
    storage_sql,
    streams_sql,
    tabular_sql,
    variants_sql,
)
SQL_STATEMENTS = {
    name: getattr(module, f"{name.upper()}_SQL")
    for module in SQL_MODULES
    for name in all_queries()
    if hasattr(module, f"{name.upper()}_SQL")
}


@pytest.fixture(scope="module")
def database(sample):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'"
            )
        yield connection


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql(sample_result, database, name):
    expected = database.sql(SQL_STATEMENTS[name])
    actual = sample_result(name)
    assert actual.column_names == list(expected.columns)
    assert_same_rows(actual, expected.fetchall())
