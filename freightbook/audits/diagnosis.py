"""Per-file results of every ingest and load validation check.

A run reports only the first check that a file fails. These views report all of them, so that a
client can be sent every required fix in one message. Files may be of any size; ``chunks`` holds
the stored chunks of a packed staged zone.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.dates import utc_to_local
from freightbook.functions.names import (
    has_denied_token,
    has_skipped_prefix,
    has_staged_suffix,
    staged_name,
)
from freightbook.functions.sql import timestamp_literal, aliased_exprs
from freightbook.functions.text import normalized_code
from freightbook.operators.columns import with_columns_evaluated_once
from freightbook.operators.csv_files import parse_files, positions, read_records
from freightbook.operators.facts import HAS_BAD_AMOUNT, LACKS_INVOICE_COLUMN
from freightbook.operators.joins import flag_matching_keys
from freightbook.operators.ledger import get_next_control_number
from freightbook.operators.staged import (
    LACKS_ROUTING_COLUMN,
    flag_registered_and_loaded,
    parse_staged,
    with_routing_columns,
)
from freightbook.operators.uploads import HAS_RESERVED_COLUMN, validate_upload_names
from freightbook.schemas import AMOUNT_COLUMNS, FACT_COLUMNS, STAGED_COPY, UPLOAD
from freightbook.sources.pieces import ChunkedFileReader, first_record_aggregate
from freightbook.sources.snapshot import SNAPSHOT_CLOCK, Snapshot
from freightbook.sources.zones import read_stored_chunks


def upload_findings(
    uploads: DataFrame,
    registry: DataFrame,
    archive: DataFrame,
    ledger: DataFrame,
    run_time: datetime,
    feed: FeedConfig = DEFAULT_FEED,
) -> DataFrame:
    """Return each upload's check results and the names that a run at ``run_time`` would assign."""

    def add_upload_checks(files: DataFrame) -> DataFrame:
        parsed = parse_files(files, feed.upload_encoding)
        return parsed.select(
            "*", *aliased_exprs(has_reserved_column=HAS_RESERVED_COLUMN)
        )

    content_checks = ChunkedFileReader(uploads, UPLOAD, feed).per_file(
        add_upload_checks,
        hashed=True,
        has_reserved_column="bool_or(has_reserved_column)",
    )
    content_checks = content_checks.drop(*uploads.drop("file_path").columns)
    name_checks = validate_upload_names(uploads, registry, archive, ledger, feed)
    return name_checks.join(content_checks, "file_path").select(
        "file_path",
        "client_id",
        "raw_name",
        *aliased_exprs(
            staged_name=staged_name(timestamp_literal(run_time)),
            modified_on_ledger_clock=utc_to_local("modified_at", feed.ledger_time_zone),
            has_skipped_prefix=has_skipped_prefix(feed),
        ),
        "archived",
        "recordcount",
        "has_reserved_column",
        "repeats_name",
        "malformed",
        "filehash",
        "entry_controlno",
        *aliased_exprs(differs_from_entry="coalesce(entry_hash != filehash, false)"),
    )


def staged_findings(
    staged: DataFrame,
    registry: DataFrame,
    ledger: DataFrame,
    facts: DataFrame,
    feed: FeedConfig = DEFAULT_FEED,
    chunks: DataFrame | None = None,
) -> DataFrame:
    """Return each staged file's check results and the routing values from its first record."""
    ledger_names = ledger.selectExpr("filename AS staged_name").distinct()
    loaded_control_numbers = facts.select("controlno").distinct()
    error_flags = "lacks_routing_column", "lacks_invoice_column", "has_bad_amount"
    file_summaries = ChunkedFileReader(staged, STAGED_COPY, feed, chunks).per_file(
        _add_staged_checks,
        **{name: f"bool_or({name})" for name in error_flags},
        **{
            name: first_record_aggregate(name)
            for name in ("controlno", "childid", "carrier_text")
        },
    )
    file_checks = file_summaries.select(
        "staged_name",
        *aliased_exprs(
            has_suffix=has_staged_suffix(feed), has_denied_token=has_denied_token(feed)
        ),
        "repeats_name",
        "malformed",
        "lacks_routing_column",
        "lacks_invoice_column",
        "recordcount",
        "controlno",
        "childid",
        *aliased_exprs(carrier=normalized_code("nullif(carrier_text, '')")),
        "has_bad_amount",
    )
    return flag_registered_and_loaded(
        flag_matching_keys(file_checks, ledger_names, "in_ledger"),
        registry,
        loaded_control_numbers,
    )


def _add_staged_checks(staged: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        with_routing_columns(staged), amounts_at=positions(AMOUNT_COLUMNS)
    ).select(
        "*",
        *aliased_exprs(
            lacks_routing_column=LACKS_ROUTING_COLUMN,
            lacks_invoice_column=LACKS_INVOICE_COLUMN,
            has_bad_amount=HAS_BAD_AMOUNT,
        ),
    )


def staged_records(
    staged: DataFrame, feed: FeedConfig = DEFAULT_FEED, chunks: DataFrame | None = None
) -> DataFrame:
    """Read staged files of any column layout into one DataFrame of raw string values.

    Files that are malformed or have duplicate header names produce no rows.
    """
    columns = [*FACT_COLUMNS, "carrier"]
    parsed = ChunkedFileReader(staged, STAGED_COPY, feed, chunks).parsed(parse_staged)
    return read_records(
        parsed, ["staged_name", "earlier"], columns, only_if="clear"
    ).selectExpr("staged_name", "earlier + record_no AS record_no", *columns)


def diagnose_uploads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the result of every ingest check for each upload."""
    snapshot = Snapshot(spark, snapshot_dir)
    return upload_findings(
        snapshot.uploads,
        snapshot.registry,
        snapshot.archive,
        snapshot.ledger,
        SNAPSHOT_CLOCK,
    )


def diagnose_staged_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the result of every load check for each staged file."""
    snapshot = Snapshot(spark, snapshot_dir)
    tables = snapshot.staged, snapshot.registry, snapshot.ledger, snapshot.facts
    return staged_findings(
        *tables, chunks=read_stored_chunks(snapshot.chunks, STAGED_COPY)
    )


def read_staged_csv(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return staged records as the load parses them, to trace the value that caused a rejection."""
    snapshot = Snapshot(spark, snapshot_dir)
    return staged_records(
        snapshot.staged, chunks=read_stored_chunks(snapshot.chunks, STAGED_COPY)
    )


def next_control_number(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the control number that will be assigned to the next new upload."""
    return get_next_control_number(Snapshot(spark, snapshot_dir).ledger)
