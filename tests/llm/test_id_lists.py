import pytest
from pyspark.sql.functions import lit

from freightbook.llm import corpus, id_lists
from freightbook.llm.corpus import quoted_columns
from freightbook.llm.id_lists import with_membership_flag
from freightbook.llm.jaccard_join import drop_near_duplicates
from tests.llm.support import documents, sort_rows, with_edge_case_rows
from tests.support import to_sorted_tuples

ROWS = with_edge_case_rows(f"text {number}" for number in range(40))
LISTED_IDS = {None, -3, 0, 7, 8, 9, 41, 1000}


@pytest.fixture
def every_list_is_long(monkeypatch):
    monkeypatch.setattr(corpus, "MOST_ROWS_TO_BROADCAST", 0)
    monkeypatch.setattr(id_lists, "STRETCH_ROWS", 8)


def filter_listed_rows(docs_df):
    ids_df = documents(
        docs_df.sparkSession, [(doc_id, None) for doc_id in LISTED_IDS]
    ).select("doc_id")
    flagged_df, is_listed = with_membership_flag(docs_df, ids_df)
    return flagged_df.filter(is_listed).select(*quoted_columns(docs_df))


def test_filters_by_small_id_list(spark):
    docs_df = documents(spark, ROWS)
    assert to_sorted_tuples(filter_listed_rows(docs_df)) == [
        row for row in to_sorted_tuples(docs_df) if row[0] in LISTED_IDS
    ]


def test_large_id_list_does_not_shuffle_documents(spark, tmp_path, every_list_is_long):
    conflicting_columns = dict.fromkeys(["stretch", "listed", "_metadata"], lit("own"))
    documents(spark, ROWS).withColumns(conflicting_columns).repartition(
        3
    ).write.parquet(f"{tmp_path}/a b")
    docs_df = spark.read.parquet(f"{tmp_path}/a b").filter("NOT doc_id <=> 8")
    result_df = filter_listed_rows(docs_df)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert to_sorted_tuples(result_df) == [
        row for row in to_sorted_tuples(docs_df) if row[0] in LISTED_IDS
    ]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_large_id_list_filters_in_memory_documents(spark, rows, every_list_is_long):
    docs_df = documents(spark, rows)
    assert to_sorted_tuples(filter_listed_rows(docs_df)) == [
        row for row in to_sorted_tuples(docs_df) if row[0] in LISTED_IDS
    ]


def test_drops_duplicates_with_large_id_list(spark, tmp_path, every_list_is_long):
    expected = [(1, "a b c d e f g"), (3, None), (4, "alone"), (None, "without an id")]
    duplicates = [(2, "A b c d e f g h"), (5, "alone"), expected[0], expected[3]]
    documents(spark, duplicates + expected).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == sort_rows(expected)
