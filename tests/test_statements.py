"""Tests that each query with a reference SQL statement matches that statement's DuckDB result."""

from pathlib import Path

import pytest

from sojourn.plans.catalog import QUERIES
from sojourn.plans.statements import statement, statement_files
from tests.helpers import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in statement_files()]
VOCABULARY = "publish_default_vocabulary"


@pytest.fixture(autouse=True)
def no_query_changes_its_input(awkward_dir, empty_dir):
    def list_input_paths() -> set[Path]:
        return {*Path(awkward_dir).rglob("*"), *Path(empty_dir).rglob("*")}

    paths_before = list_input_paths()
    yield
    assert list_input_paths() == paths_before


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, statement(name))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in [*QUERIES_WITH_SQL, VOCABULARY]]
)
def test_queries_without_sql_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_vocabulary_is_complete_with_zero_counts_for_empty_input(spark, empty_dir):
    rows = QUERIES[VOCABULARY](spark, empty_dir).collect()
    assert len(rows) > 1000
    assert {(row.n_reviews, row.avg_rating) for row in rows} == {(0, None)}
