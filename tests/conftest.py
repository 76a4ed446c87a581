import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from freightbook import schemas
from freightbook.catalog import named_queries
from freightbook.sources.stores import open_stores
from tests.awkward_feed import write_edge_case_feed
from tests.support import CLIENTS, TABLE_SCHEMAS, arrow_table, make_df

# The suite runs thousands of tiny jobs, which are faster without the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark():
    # Use a DST time zone other than the ledger's to expose results that depend on the session zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Lord_Howe")
        .config("spark.default.parallelism", "3")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_feed() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_feed(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward-feed")
    write_edge_case_feed(folder, seed=1)
    return str(folder)


@pytest.fixture
def registry(spark):
    return make_df(spark, schemas.REGISTRY_SCHEMA, CLIENTS)


@pytest.fixture
def stores(spark, tmp_path):
    return open_stores(spark, str(tmp_path / "feed"))


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Return a function that runs a named query on a two-client feed built from the given rows."""

    def run_query(query: str, **tables: list[dict]):
        folder = tmp_path_factory.mktemp("feed")
        tables = {"client_registry": CLIENTS} | tables
        for name, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
            )
        return named_queries()[query](spark, str(folder))

    return run_query
