"""Test the SQL warehouse: key lookups, control number generation and streaming loads."""

import pyarrow.parquet as pq
import pytest
from freightbook.sources import jdbc
from freightbook.sources.database import create_embedded_database
from freightbook.sources.jdbc import JdbcTable
from freightbook.sources.stores import with_warehouse
from tests.support import (
    entry,
    make_df,
    to_sorted_tuples,
)


@pytest.fixture
def warehouse(spark, stores):
    return with_warehouse(stores, create_embedded_database(spark))


def test_ledger_lookup_supports_clob_filename_column(spark):
    ledger = JdbcTable(
        spark,
        create_embedded_database(spark),
        "old",
        "controlno bigint, filename string",
    )
    ledger.execute("CREATE TABLE old (controlno BIGINT, filename CLOB)")
    ledger.execute("INSERT INTO old VALUES (1, 'it''s'), (2, 'other')")
    filenames_df = make_df(
        spark, "filename string", [{"filename": n} for n in ("it's", "é" * 3000, None)]
    )
    assert to_sorted_tuples(ledger.rows_with(filenames_df)) == [(1, "it's")]
