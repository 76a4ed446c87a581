"""The stores that persist ingest and load state between runs, and their locations in a feed."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from freightbook import schemas
from freightbook.functions.text import matches_pattern
from freightbook.session import apply_defaults
from freightbook.sources.filesystem import Folder
from freightbook.sources.folders import (
    FolderZone,
    read_client_locations,
    read_upload_folders,
)
from freightbook.sources.jdbc import JdbcTable
from freightbook.sources.table import Table

STRICT_CSV_OPTIONS = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}

_LOCATIONS_DIR = "locations"


class Store(Protocol):
    """The interface ingest and load require of a Parquet table, folder of files or SQL table."""

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the store does not exist yet."""

    def distinct(self, column: str) -> DataFrame:
        """Return the distinct values of a column."""

    def version(self) -> int:
        """Return a number that changes with every write that another run's plan could depend on."""

    def append(self, rows: DataFrame, *, on_version: int | None = None) -> None:
        """Append rows. Readers never see a partially written client file.

        Raises ``WriteConflict`` and appends nothing if the store is no longer at ``on_version``.
        """


@dataclass(frozen=True)
class Stores[Kind: Store]:
    """The persistent state of a feed.

    Attributes:
        ledger: One entry per ingested file: its control number, record count and hash.
        staged: A stamped UTF-8 copy of each ingested file, ready to be loaded.
        archive: The original bytes of each ingested file. An entry marks the file as processed.
        facts: The charge lines of all loaded files.
        purged: The control numbers of intentionally deleted batches, which must not be reloaded.
        inspections: Cached inspection results per staged file, so the load need not reread it.
        chunks: The chunk locations of packed-zone objects that are too large to store inline.
    """

    ledger: Kind
    staged: Kind
    archive: Kind
    facts: Kind
    purged: Table
    inspections: Table
    chunks: Table


# The folder name and schema of each store's Parquet table.
TABLES = {
    "ledger": ("control_ledger", schemas.LEDGER_SCHEMA),
    "staged": ("staged_files", schemas.STAGED_SCHEMA),
    "archive": ("raw_archive", schemas.ARCHIVE_SCHEMA),
    "facts": ("invoice_facts", schemas.FACTS_SCHEMA),
    "purged": ("purged_batches", "controlno bigint"),
    "inspections": ("staged_inspections", schemas.INSPECTIONS_SCHEMA),
    "chunks": ("object_chunks", schemas.CHUNKS_SCHEMA),
}


def get_loaded_control_numbers(stores: Stores) -> DataFrame:
    """Return the distinct loaded or purged control numbers, which must not be loaded again."""
    control_numbers = stores.facts.distinct("controlno")
    return (
        control_numbers.union(stores.purged.read()).distinct()
        if stores.purged.version()
        else control_numbers
    )


def register_store_location(
    spark: SparkSession, root: str, store: str, location: Mapping[str, str]
) -> None:
    """Permanently register an external location for one of a feed's stores or its ``uploads``.

    A location is a ``folder``, or a JDBC ``url`` with a ``table`` and an optional path to a JSON
    file of ``options``. Relocating a store would orphan its data, so that raises ``ValueError``.
    """
    existing_location = _get_store_location(spark, root, store)
    if existing_location == location:
        return
    if existing_location or (
        store in TABLES and open_table(spark, root, store).read().inputFiles()
    ):
        raise ValueError(
            f"The feed already has its {store} at {existing_location or root}."
        )
    Folder(spark, root).create(f"{_LOCATIONS_DIR}/{store}.json", json.dumps(location))


def _get_store_location(
    spark: SparkSession, root: str, store: str
) -> dict[str, str] | None:
    feed_folder = Folder(spark, root)
    location_file = f"{_LOCATIONS_DIR}/{store}.json"
    return (
        json.loads(feed_folder.read(location_file))
        if feed_folder.exists(location_file)
        else None
    )


def open_table(spark: SparkSession, root: str, store: str) -> Table:
    """Open a store's table under ``root``, with any exported ``<name>.parquet`` as its base."""
    name, schema = TABLES[store]
    has_export = Folder(spark, root).exists(f"{name}.parquet")
    return Table(
        spark,
        f"{root}/{name}",
        schema,
        f"{root}/{name}.parquet" if has_export else None,
    )


def open_store(spark: SparkSession, root: str, store: str) -> Store:
    """Open a store at its registered location, defaulting to its Parquet table under ``root``."""
    apply_defaults(spark)
    location = _get_store_location(spark, root, store)
    if location is None:
        return open_table(spark, root, store)
    if "folder" in location:
        zone_factory = {"staged": FolderZone.staged, "archive": FolderZone.archive}[
            store
        ]
        return zone_factory(spark, location["folder"])
    options = (
        json.loads(Path(location["options"]).read_text())
        if "options" in location
        else None
    )
    return JdbcTable(
        spark, location["url"], location["table"], TABLES[store][1], options
    )


def open_stores(spark: SparkSession, root: str) -> Stores:
    """Open all stores of the feed under ``root``. Stores that do not exist yet read as empty."""
    return Stores(**{store: open_store(spark, root, store) for store in TABLES})


def with_warehouse(
    stores: Stores, url: str, options: Mapping[str, str] | None = None
) -> Stores:
    """Return the stores with the ledger and fact table backed by the database at a JDBC URL."""
    spark = stores.purged.spark
    ledger, facts = (
        JdbcTable(spark, url, *TABLES[name], options) for name in ("ledger", "facts")
    )
    return replace(stores, ledger=ledger, facts=facts)


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """The clients of the feed under ``root``, from ``client_registry.csv`` or ``.parquet``."""
    reader = spark.read.schema(schemas.REGISTRY_SCHEMA)
    if not Folder(spark, root).exists("client_registry.csv"):
        return reader.parquet(f"{root}/client_registry.parquet")
    return _validate_registry(
        reader.csv(f"{root}/client_registry.csv", **STRICT_CSV_OPTIONS)
    )


def _validate_registry(registry: DataFrame) -> DataFrame:
    """Reject a hand-edited registry that could cause a file to be ingested twice or misnamed."""
    valid_name_expr = f"if({matches_pattern('client_name', '[A-Za-z0-9]+')}, lower(client_name), NULL)"
    count_exprs = [
        "count(*)",
        "count(DISTINCT client_id)",
        f"count(DISTINCT {valid_name_expr})",
    ]
    if len(set(registry.selectExpr(*count_exprs).first())) > 1:
        raise ValueError(
            "Each client needs its own id, and its own name of letters and digits."
        )
    return registry


def read_locations(spark: SparkSession, root: str) -> DataFrame | None:
    """``client_name`` and ``location`` from the feed's ``client_locations.csv``, if it has one."""
    if not Folder(spark, root).exists("client_locations.csv"):
        return None
    reader = spark.read.schema("client_name string, location string")
    client_locations = reader.csv(f"{root}/client_locations.csv", **STRICT_CSV_OPTIONS)
    count_exprs = [
        "count(*)",
        "count(DISTINCT client_name)",
        "count(DISTINCT location)",
    ]
    if len(set(client_locations.selectExpr(*count_exprs).first())) > 1:
        raise ValueError(
            "Each client needs one location, and each location one client."
        )
    return client_locations


def read_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Read the uploads of the feed under ``root``.

    Uses the first available source: per-client locations, a registered parent folder of upload
    folders, the ``landing_files.parquet`` table, or the folders under ``landing_files``.
    """
    apply_defaults(spark)
    if (client_locations := read_locations(spark, root)) is not None:
        return read_client_locations(client_locations)
    if location := _get_store_location(spark, root, "uploads"):
        return read_upload_folders(spark, location["folder"])
    if Folder(spark, root).exists("landing_files.parquet"):
        return spark.read.schema(schemas.UPLOADS_SCHEMA).parquet(
            f"{root}/landing_files.parquet"
        )
    return read_upload_folders(spark, f"{root}/landing_files")
