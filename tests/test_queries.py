"""Compare each query that has an SQL definition with that definition's result in DuckDB."""

import pytest

from apronlake.queries import get_all_queries, load_sql_definition
from apronlake.sources.dataset import TABLE_SCHEMAS
from tests.support import assert_matches_sql, append_to_table

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if load_sql_definition(name)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        append_to_table(folder, table, [])
    return str(folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), sample_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_messy_data(spark, messy_dir, name):
    assert_matches_sql(QUERIES[name](spark, messy_dir), messy_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, empty_dir, name)
    else:
        assert result_df.count() == (336 if name == "hourly_delay_forecast" else 0)
