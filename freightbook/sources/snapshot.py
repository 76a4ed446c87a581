"""A read-only view of a feed's folder, used as the input to the named queries.

Queries that run a job use branches of the stores in scratch storage. This is a dry run: it shows
what the job would do to the feed without modifying any of its stores.
"""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.schemas import ORIGINAL, PARSED_LINES_SCHEMA, STAGED_COPY
from freightbook.sources.filesystem import Folder
from freightbook.sources.scratch import new_scratch_path
from freightbook.sources.stores import (
    TABLES,
    Stores,
    open_store,
    open_table,
    read_registry,
    read_uploads,
)
from freightbook.sources.table import Table
from freightbook.sources.zones import pack_zone

# The run timestamp (UTC) for jobs that run on a snapshot. Fixed so that results are reproducible.
SNAPSHOT_CLOCK = datetime(2025, 6, 1, 12)

# Maps each auxiliary store to the stores it supports. It is included whenever any of them is.
_RELATED_STORES = {
    "purged": {"facts"},
    "inspections": {"staged"},
    "chunks": {"staged", "archive"},
}
_ZONES = {kind.store: kind for kind in (STAGED_COPY, ORIGINAL)}


class Snapshot:
    """The tables of the feed in ``folder``, each as of its first access."""

    def __init__(
        self, spark: SparkSession, folder: str, feed: FeedConfig = DEFAULT_FEED
    ):
        if not Folder(spark, folder).exists("."):
            raise FileNotFoundError(folder)
        self.spark = spark
        self.folder = folder
        self._feed = feed

    @cached_property
    def registry(self) -> DataFrame:
        return read_registry(self.spark, self.folder)

    @cached_property
    def uploads(self) -> DataFrame:
        return read_uploads(self.spark, self.folder)

    @cached_property
    def parsed_lines(self) -> DataFrame:
        return self.spark.read.schema(PARSED_LINES_SCHEMA).parquet(
            f"{self.folder}/parsed_lines.parquet"
        )

    @cached_property
    def ledger(self) -> DataFrame:
        return open_store(self.spark, self.folder, "ledger").read()

    @cached_property
    def staged(self) -> DataFrame:
        return open_store(self.spark, self.folder, "staged").read()

    @cached_property
    def archive(self) -> DataFrame:
        return open_store(self.spark, self.folder, "archive").read()

    @cached_property
    def facts(self) -> DataFrame:
        return open_store(self.spark, self.folder, "facts").read()

    @cached_property
    def chunks(self) -> Table:
        return open_table(self.spark, self.folder, "chunks")

    def stores(self, *seeded_stores: str, root: str | None = None) -> Stores[Table]:
        """Return scratch stores. ``seeded_stores`` start with the feed's data, the others empty.

        A store that is not a Parquet table is copied first, with large files split into chunks.
        Reopening the same ``root`` returns the same stores, as another process would see them.
        """
        root = root or new_scratch_path(self.spark, "stores")
        base_tables = self._as_tables(
            [
                store
                for store in TABLES
                if not _RELATED_STORES.get(store, {store}).isdisjoint(seeded_stores)
            ]
        )

        def open_scratch_table(store: str) -> Table:
            if store in base_tables:
                return base_tables[store].branch(f"{root}/{store}")
            return open_table(self.spark, root, store)

        return Stores(**{store: open_scratch_table(store) for store in TABLES})

    def _as_tables(self, store_names: list[str]) -> dict[str, Table]:
        tables = {
            store: open_store(self.spark, self.folder, store) for store in store_names
        }
        for store in store_names:
            if isinstance(source := tables[store], Table):
                continue
            copy_root = new_scratch_path(self.spark, "copies")
            tables[store] = open_table(self.spark, copy_root, store)
            if store in _ZONES:
                tables["chunks"] = tables["chunks"].branch(f"{copy_root}/chunks")
                pack_zone(
                    source, _ZONES[store], tables[store], tables["chunks"], self._feed
                )
            else:
                tables[store].append(source.read())
        return tables
