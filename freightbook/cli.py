"""Run the feed's jobs and queries from the command line."""

import argparse
import inspect
import json
import time
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from freightbook.catalog import named_queries
from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.plans.compaction import TARGET_FILE_BYTES, compact
from freightbook.plans.evidence import fetch_evidence
from freightbook.plans.ingest import ingest
from freightbook.plans.load import load
from freightbook.plans.repairs import (
    prune_loaded,
    purge_copies,
    reload_corrections,
    replay_from_archive,
)
from freightbook.plans.restore import restore_entries
from freightbook.plans.run import RUN_LOG, refusals, run_feed
from freightbook.schemas import STAGED_COPY
from freightbook.session import build_session
from freightbook.sources.file_list import publish_file_list
from freightbook.sources.folders import (
    ADDRESS_COLUMN,
    absolute_location,
    check_locations,
)
from freightbook.sources.jdbc import JdbcTable
from freightbook.sources.monthly import MonthlyFacts
from freightbook.sources.scratch import scratch_scope
from freightbook.sources.stores import (
    STRICT_CSV_OPTIONS,
    TABLES,
    Stores,
    open_store,
    open_stores,
    open_table,
    register_store_location,
    read_locations,
    read_registry,
    read_uploads,
)
from freightbook.sources.table import Table
from freightbook.sources.zones import read_stored_chunks
from freightbook.streaming.arrivals import stream_uploads
from freightbook.streaming.stages import FeedStream

CHANGING_FACTS = ("run", "load", "watch", "replay", "reload", "purge")
# Each pass waits for one or two triggers of every stage's streaming query, so the trigger
# interval must be shorter than the polling interval.
TRIGGERS_PER_PASS = 20


class Commands:
    """CLI command handlers, one method per command. Method docstrings are used as help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        for store, location in _get_storage_locations(vars(options)).items():
            register_store_location(spark, options.root, store, location)
        if vars(options).get("database_numbers"):
            ledger = open_store(spark, options.root, "ledger")
            if not isinstance(ledger, JdbcTable):
                raise SystemExit("--database-numbers needs the ledger in a database.")
            ledger.create(generate_from=self._feed().first_control_number)

    def run(self) -> None:
        """Ingest new uploads, load the staged zone, and log each file's outcome."""
        inputs = (
            self._uploads(),
            self._registry(),
            self._stores(),
            self._clock(),
            self._feed(),
        )
        outcomes = run_feed(*inputs, self._run_log(), self.options.commits)
        _print_counts("ingest", outcomes.ingest)
        _print_counts("load", outcomes.load)

    def refused(self) -> None:
        """Show the files rejected by the last logged run, with the reasons."""
        refusals(self._run_log().read()).show(self.options.rows, truncate=False)

    def ingest(self) -> None:
        """Assign control numbers to new uploads, add ledger entries, and stage and archive them."""
        outcomes = ingest(
            self._uploads(),
            self._registry(),
            self._stores(),
            self._clock(),
            self._feed(),
        )
        _print_counts("ingest", outcomes)

    def load(self) -> None:
        """Append the valid staged files to the fact table."""
        outcomes = load(
            self._registry(), self._stores(), self._feed(), self.options.commits
        )
        _print_counts("load", outcomes)

    def replay(self) -> None:
        """Load the archived originals of ledger entries that have no fact rows."""
        _print_counts(
            "replay",
            replay_from_archive(self._registry(), self._stores(), self._feed()),
        )

    def restore(self) -> None:
        """Restore missing ledger entries for archived files, using their stamped control number."""
        outcomes = restore_entries(self._registry(), self._stores(), feed=self._feed())
        _print_counts("restore", outcomes)

    def watch(self) -> None:
        """Stream the upload folders through the ingest and load stages."""
        root = f"{self.options.root}/stream"
        stores = self._stores("staged")
        stream = FeedStream(self.spark, root, self._registry(), stores, self._feed())

        def read_upload_stream() -> DataFrame:
            with scratch_scope(self.spark):
                uploads = self._uploads()
                if ADDRESS_COLUMN not in uploads.columns:
                    raise SystemExit("watch needs real upload folders.")
                return stream_uploads(uploads, f"{root}/arrivals")

        if self.options.every is None:
            stream.advance(read_upload_stream(), datetime.now(UTC))
            return _print_counts("ingest", stream.ingest.outcomes())
        with stream.following(
            read_upload_stream(), self.options.every / TRIGGERS_PER_PASS
        ):
            while True:
                stream.ingest.registry = stream.load.registry = self._registry()
                stream.advance(read_upload_stream(), datetime.now(UTC))
                self.publish_files()
                time.sleep(self.options.every)

    def evidence(self) -> None:
        """Fetch the clients' source records for disputed shipments and copy the original files."""
        reader = self.spark.read.schema("controlno bigint, trackingnumber string")
        requests = reader.csv(self.options.requests, **STRICT_CSV_OPTIONS)
        output = self.options.output
        inputs = self._registry(), self._stores(), f"{output}/originals", self._feed()
        results = fetch_evidence(requests, *inputs)
        results.write.parquet(f"{output}/records")
        _print_counts("evidence", results.dropDuplicates(requests.columns))

    def reload(self) -> None:
        """Replace the batches of uploads that clients have corrected."""
        stores = self._stores("ledger", "facts")
        outcomes = reload_corrections(
            self._uploads(), self._registry(), stores.ledger, stores.facts, self._feed()
        )
        _print_counts("reload", outcomes)

    def purge(self) -> None:
        """Remove batches that duplicate another loaded batch under a different file name."""
        stores = self._stores("facts")
        removed = purge_copies(stores.ledger.read(), stores.facts, stores.purged)
        print(f"purge: removed {removed.count()}")

    def prune(self) -> None:
        """Remove successfully loaded files from the staged zone."""
        stores = self._stores("staged")
        chunks = read_stored_chunks(stores.chunks, STAGED_COPY)
        outcomes = prune_loaded(
            stores.staged, stores.ledger.read(), stores.facts.read(), chunks
        )
        _print_counts(
            "prune", outcomes.selectExpr("if(removed, 'removed', 'kept') AS status")
        )

    def compact(self) -> None:
        """Compact the fact table's small files."""
        merged = compact(
            self._stores("facts").facts, "controlno", self.options.file_bytes
        )
        print(f"compact: merged {merged}")

    def leftovers(self) -> None:
        """List orphan files that no store references. They are safe to delete while no job runs."""
        for store in TABLES:
            for path in open_table(self.spark, self.options.root, store).leftovers():
                print(path)

    def publish(self) -> None:
        """Write the fact table as a dataset partitioned by invoice month."""
        dataset = MonthlyFacts(self.spark, self.options.output)
        dataset.publish(self._stores().facts.read(), self.options.month)

    def query(self) -> None:
        """Run a named query without modifying the feed."""
        query = named_queries()[self.options.name]
        kwargs = (
            {"now": self._clock()}
            if "now" in inspect.signature(query).parameters
            else {}
        )
        result = query(self.spark, self.options.root, **kwargs)
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=60)

    def publish_files(self) -> None:
        """Publish a manifest of a Parquet fact table's current data files for external readers."""
        facts = open_store(self.spark, self.options.root, "facts")
        if isinstance(facts, Table) and facts.version():
            publish_file_list(facts)

    def _registry(self) -> DataFrame:
        return read_registry(self.spark, self.options.root)

    def _uploads(self) -> DataFrame:
        if (clients := read_locations(self.spark, self.options.root)) is not None:
            for client in (
                check_locations(clients).filter("NOT location_found").toLocalIterator()
            ):
                print(f"{client.client_name}: no folder at {client.location}")
        return read_uploads(self.spark, self.options.root)

    def _run_log(self) -> Table:
        return Table(self.spark, f"{self.options.root}/run_log", RUN_LOG)

    def _stores(self, *parquet_stores: str) -> Stores:
        """Open the feed's stores, exiting if any of ``parquet_stores`` is not a Parquet table."""
        stores = open_stores(self.spark, self.options.root)
        for store in parquet_stores:
            if not isinstance(getattr(stores, store), Table):
                raise SystemExit(
                    f"{self.options.command} needs the {store} store in Parquet."
                )
        return stores

    def _feed(self) -> FeedConfig:
        return replace(DEFAULT_FEED, **self.options.settings)

    def _clock(self) -> datetime:
        return self.options.clock or datetime.now(UTC)


def parse_arguments(arguments: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="freightbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = getattr(Commands, name).__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.add_argument("root", help="the feed's folder")
        return subparser

    feed, uploads, clock, stores, commits = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    commits.add_argument(
        "--commits", type=int, default=1, help="commits to cut a long load into"
    )
    feed.add_argument(
        "--settings",
        type=_load_json_file,
        default={},
        help="JSON file of feed settings",
    )
    uploads.add_argument("--uploads", help="folder that holds <client>/uploads/<file>")
    clock.add_argument(
        "--clock", type=datetime.fromisoformat, help="UTC run time; default: now"
    )
    stores.add_argument("--staged-folder", help="keep staged files here, one file each")
    stores.add_argument(
        "--archive-folder", help="keep archived originals here, one file each"
    )
    stores.add_argument(
        "--jdbc-url", help="keep the ledger and the facts in this database"
    )
    stores.add_argument("--jdbc-options", help="JSON file with user and password")
    stores.add_argument(
        "--database-numbers",
        action="store_true",
        help="let a new ledger generate the numbers",
    )
    stores.add_argument("--ledger-table", default="control_ledger")
    stores.add_argument("--fact-table", default="invoice_facts")

    add_command("run", feed, uploads, clock, stores, commits)
    add_command("refused").add_argument(
        "--rows", type=int, default=100, help="most files to show"
    )
    add_command("ingest", feed, uploads, clock, stores)
    add_command("load", feed, stores, commits)
    add_command("restore", feed)
    add_command("replay", feed, stores)
    add_command("watch", feed, uploads, stores).add_argument(
        "--every",
        type=float,
        help="seconds between passes; default: catch up once and stop",
    )
    evidence = add_command("evidence", feed)
    evidence.add_argument(
        "requests", help="CSV file with the header controlno,trackingnumber"
    )
    evidence.add_argument(
        "output", help="new folder for the records and the original files"
    )
    add_command("reload", feed, uploads)
    add_command("purge")
    add_command("prune")
    add_command("compact").add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="the size to aim for"
    )
    add_command("leftovers")
    publish = add_command("publish")
    publish.add_argument("output", help="the dataset's folder")
    publish.add_argument(
        "--month", type=_parse_month, help="replace only this month, as YYYY-MM"
    )
    query = add_command("query", clock)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see 'queries'"
    )
    query.add_argument(
        "--output", help="new Parquet folder for the result; default: show it"
    )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser.parse_args(arguments)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = parse_arguments(arguments)
    if options.command == "queries":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        commands = Commands(spark or build_session(), options)
        getattr(commands, options.command)()
        if options.command in CHANGING_FACTS:
            commands.publish_files()


def _get_storage_locations(options: dict) -> dict[str, dict[str, str]]:
    """Return the upload and store locations set by the options, to be persisted for later runs."""
    folder_options = {
        "uploads": "uploads",
        "staged": "staged_folder",
        "archive": "archive_folder",
    }
    locations = {
        store: {"folder": absolute_location(options[option])}
        for store, option in folder_options.items()
        if options.get(option)
    }
    if options.get("jdbc_url"):
        jdbc_config = {"url": options["jdbc_url"]}
        if options["jdbc_options"]:
            jdbc_config["options"] = absolute_location(options["jdbc_options"])
        locations["ledger"] = jdbc_config | {"table": options["ledger_table"]}
        locations["facts"] = jdbc_config | {"table": options["fact_table"]}
    return locations


def _print_counts(job: str, outcomes: DataFrame) -> None:
    counts = sorted(outcomes.groupBy("status").count().collect())
    print(
        f"{job}: {', '.join(f'{status} {count}' for status, count in counts) or 'no files'}"
    )


def _load_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text())


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()
