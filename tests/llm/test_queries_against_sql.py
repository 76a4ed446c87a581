import duckdb
import pytest

from freightbook.llm import duckdb_sql, queries


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, duckdb_sql.REPEATED_PASSAGES),
        (queries.benchmark_contamination, duckdb_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_components, duckdb_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["repeated_passages", "benchmark_contamination", "near_duplicate_components"],
)
def test_query_matches_duckdb_sql(spark, small_corpus, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_corpus}/{table}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table().sort_by("doc_id")
    actual = query(spark, small_corpus).toArrow().sort_by("doc_id")
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()
