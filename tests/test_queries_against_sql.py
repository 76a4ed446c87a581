"""Check that each query with a DuckDB reference statement returns exactly the same rows and types."""

import pytest

from freightbook.audits import duckdb_sql as audits_sql
from freightbook.catalog import named_queries
from freightbook.operators import partitioning
from freightbook.plans import duckdb_sql as plans_sql
from freightbook.reports import duckdb_sql as reports_sql
from freightbook.session import settings
from freightbook.sources import contents
from tests.support import assert_matches_sql

QUERIES = named_queries()
SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (plans_sql, audits_sql, reports_sql)
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
@pytest.mark.parametrize("feed", ["awkward_feed", "sample_feed"])
def test_query_matches_reference_sql(spark, request, feed, name):
    feed_dir = request.getfixturevalue(feed)
    assert_matches_sql(QUERIES[name](spark, feed_dir), SQL_BY_QUERY[name], feed_dir)


@pytest.mark.parametrize("name", ["reload_corrected_files"])
def test_large_input_plans_match_reference_sql(spark, awkward_feed, monkeypatch, name):
    monkeypatch.setattr(contents, "MOST_FILES_TO_BROADCAST", 0)
    monkeypatch.setattr(partitioning, "LARGE_FILE_RECORDS", 3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            QUERIES[name](spark, awkward_feed), SQL_BY_QUERY[name], awkward_feed
        )
