"""Ingest transformations: identify new uploads, validate them and assign control numbers.

Every step keeps one row per file, and only ``inspect_uploads`` reads file content.
"""

from pyspark.sql import DataFrame

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.dates import utc_to_local
from freightbook.functions.names import file_hash, has_skipped_prefix, raw_name
from freightbook.functions.sql import (
    first_matching_label,
    aliased_exprs,
    sql_string_list,
    text_literal,
)
from freightbook.operators.csv_files import parse_files
from freightbook.operators.joins import (
    left_join_lookup,
    flag_matching_keys,
    prefilter_history,
)
from freightbook.operators.ledger import ledger_entries
from freightbook.operators.ordering import with_row_number
from freightbook.schemas import RESERVED_COLUMNS

PROCESSING_ORDER = ("client_order", "client_name", "file_name", "file_path")
HAS_RESERVED_COLUMN = (
    f"arrays_overlap(names, array({sql_string_list(RESERVED_COLUMNS)}))"
)


def validate_upload_names(
    uploads: DataFrame,
    registry_df: DataFrame,
    archive_df: DataFrame,
    ledger_df: DataFrame,
    feed: FeedConfig = DEFAULT_FEED,
) -> DataFrame:
    """Validate uploads by name only.

    Adds the client's ID and sort order, ``raw_name``, the file's ledger entry if it has one, and
    ``name_status``: the reason ingest skips the file, or null if it is pending.
    """
    enriched_df = uploads.join(registry_df, "client_name", "left").select(
        "*", *aliased_exprs(raw_name=raw_name())
    )
    name_status_expr = first_matching_label(
        unknown_client="client_id IS NULL",
        skipped_prefix=has_skipped_prefix(feed),
        already_archived="archived",
    )
    archived_names_df = prefilter_history(
        archive_df.select("raw_name"), uploads, raw_name=raw_name()
    )
    entries_df = ledger_entries(
        prefilter_history(ledger_df, uploads, filename="file_name")
    )
    return (
        flag_matching_keys(enriched_df, archived_names_df, "archived")
        .join(entries_df, ["client_id", "file_name"], "left")
        .select("*", *aliased_exprs(name_status=name_status_expr))
    )


def inspect_uploads(uploads: DataFrame, feed: FeedConfig = DEFAULT_FEED) -> DataFrame:
    """Add ``filehash``, ``recordcount`` and ``content_status``: the first failed check, or null."""
    content_status_expr = first_matching_label(
        vanished="content IS NULL",
        empty_file="recordcount = 0",
        reserved_column=HAS_RESERVED_COLUMN,
        duplicate_columns="repeats_name",
        malformed_csv="malformed",
    )
    return parse_files(uploads, feed.upload_encoding).select(
        *uploads.columns,
        "recordcount",
        *aliased_exprs(filehash=file_hash(), content_status=content_status_expr),
    )


def validate_uploads(inspected_df: DataFrame) -> DataFrame:
    """Add ``status`` to pending uploads that have been inspected.

    A ledger entry without an archive object indicates an interrupted ingest. The file can resume
    with its existing control number only if its hash still matches the entry.
    """
    hash_status_expr = first_matching_label(
        hash_mismatch="entry_hash != filehash", otherwise="ingested"
    )
    return inspected_df.select(
        "*", *aliased_exprs(status=f"coalesce(content_status, {hash_status_expr})")
    )


def find_duplicate_uploads(valid_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``duplicate_of`` for uploads that duplicate a file from the same client.

    The original is the ledger entry with that hash and the lowest control number, or else the first
    matching upload by name. A file with its own ledger entry is never treated as a duplicate.
    """
    dedup_keys = ["client_id", "filehash"]
    existing_df = ledger_df.filter("filehash IS NOT NULL").selectExpr(
        "clientid AS client_id",
        "filehash",
        "false AS is_new",
        "controlno",
        "filename AS file_name",
    )
    incoming_df = valid_df.selectExpr(
        *dedup_keys, "true AS is_new", "0L AS controlno", "file_name"
    )
    originals_df = (
        existing_df.unionByName(incoming_df)
        .groupBy(*dedup_keys)
        .agg(
            *aliased_exprs(
                duplicate_of="min(struct(is_new, controlno, file_name)).file_name"
            )
        )
    )
    new_uploads_df = valid_df.filter("entry_controlno IS NULL").select(
        "file_path", "file_name", *dedup_keys
    )
    return (
        left_join_lookup(new_uploads_df, originals_df, dedup_keys)
        .filter("duplicate_of != file_name")
        .select("file_path", "duplicate_of")
    )


def assign_control_numbers(
    accepted_df: DataFrame, start_number: int | None
) -> DataFrame:
    """Add ``controlno`` and ``reused``, reusing the ledger's number or assigning the next in processing order.

    Newly assigned numbers are materialized, so they are stable across reads. If ``start_number`` is
    None, new files get a null ``controlno``, because the ledger generates their numbers.
    """
    flagged_df = accepted_df.selectExpr("*", "entry_controlno IS NOT NULL AS reused")
    if start_number is None:
        return flagged_df.selectExpr("*", "entry_controlno AS controlno")
    return (
        with_row_number(
            flagged_df, ["reused", *PROCESSING_ORDER], "next_free", start_number
        )
        .selectExpr("*", "coalesce(entry_controlno, next_free) AS controlno")
        .drop("next_free")
    )


def build_ledger_entries(
    numbered_df: DataFrame, run_time_expr: str, feed: FeedConfig = DEFAULT_FEED
) -> DataFrame:
    """Build ledger entries for numbered files that have none yet. ``run_time_expr`` is the run time in UTC."""
    return numbered_df.filter("NOT reused").select(
        *aliased_exprs(
            controlno="controlno",
            clientid="client_id",
            filename="file_name",
            recordcount="recordcount",
            loadtimestamp=utc_to_local(run_time_expr, feed.ledger_time_zone),
            sourcesystem=text_literal(feed.source_system),
            filehash="filehash",
            carrier=text_literal(feed.carrier),
        )
    )
