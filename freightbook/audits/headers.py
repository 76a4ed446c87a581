"""Header validation and schema drift audits for client CSV files.

For large files, only the header is read.
"""

from pyspark.sql import DataFrame, SparkSession

from freightbook.config import DEFAULT_FEED, STAGED_ENCODING, FeedConfig
from freightbook.functions.sql import aliased_exprs, sql_string_list
from freightbook.operators.csv_files import absent_names, parse_headers
from freightbook.operators.ordering import with_preceding_values
from freightbook.operators.staged import HEADER_RENAMES
from freightbook.schemas import INVOICE_COLUMNS, ROUTING_COLUMNS, STAGED_COPY, UPLOAD
from freightbook.sources.pieces import ChunkedFileReader
from freightbook.sources.scratch import materialize
from freightbook.sources.snapshot import Snapshot
from freightbook.sources.zones import read_stored_chunks


def describe_headers(
    staged: DataFrame, feed: FeedConfig = DEFAULT_FEED, chunks: DataFrame | None = None
) -> DataFrame:
    """Return the detected, missing, extra and duplicate columns of each staged file."""
    expected_columns = f"array({sql_string_list(ROUTING_COLUMNS + INVOICE_COLUMNS)})"
    duplicate_names = "filter(names, (name, at) -> array_position(names, name) <= at)"
    headers = ChunkedFileReader(staged, STAGED_COPY, feed, chunks).headers()
    return parse_headers(headers, STAGED_ENCODING, HEADER_RENAMES).select(
        "staged_name",
        *aliased_exprs(
            column_count="size(names)",
            detected="array_join(names, '|')",
            missing_routing=_listed(absent_names(ROUTING_COLUMNS)),
            missing_invoice=_listed(absent_names(INVOICE_COLUMNS)),
            extra=_listed(f"array_except(names, {expected_columns})"),
            repeated=_listed(f"array_distinct({duplicate_names})"),
        ),
    )


def find_layout_changes(
    uploads: DataFrame, feed: FeedConfig = DEFAULT_FEED
) -> DataFrame:
    """Find uploads whose column names or order differ from the client's previous upload."""
    layouts = (
        parse_headers(
            ChunkedFileReader(uploads, UPLOAD, feed).headers(), feed.upload_encoding
        )
        .filter("size(names) > 0")
        .select("file_path", "client_name", "modified_at", "file_name", "names")
    )
    # The ordering step scans its input twice, so materialize just the headers first.
    with_history = with_preceding_values(
        materialize(layouts, "layouts"),
        group="client_name",
        order=["modified_at", "file_name", "file_path"],
        value="struct(file_name, names)",
        length=1,
    )
    return (
        with_history.selectExpr("*", "get(history, 0) AS previous")
        .filter("previous.names != names")
        .select(
            "file_path",
            "client_name",
            "modified_at",
            *aliased_exprs(
                previous_file="previous.file_name",
                added=_listed("array_except(names, previous.names)"),
                removed=_listed("array_except(previous.names, names)"),
            ),
        )
    )


def suggest_header_names(
    uploads: DataFrame, feed: FeedConfig = DEFAULT_FEED, max_edits: int = 2
) -> DataFrame:
    """Match each client's unknown headers to the closest invoice column within ``max_edits``."""
    known_columns = sql_string_list(INVOICE_COLUMNS)
    candidate = "struct(levenshtein(header_name, name) AS distance, name AS suggestion)"
    candidates = f"transform(array({known_columns}), name -> {candidate})"
    best_match = f"array_min(filter({candidates}, candidate -> candidate.distance <= {max_edits}))"
    return (
        parse_headers(
            ChunkedFileReader(uploads, UPLOAD, feed).headers(), feed.upload_encoding
        )
        .select(
            "*",
            *aliased_exprs(
                header_name=f"explode(array_except(names, array('', {known_columns})))"
            ),
        )
        .groupBy("client_name", "header_name")
        .agg(*aliased_exprs(files="count(*)", first_seen="min(modified_at)"))
        .select("*", *aliased_exprs(nearest=best_match))
        .selectExpr("* EXCEPT (nearest)", "nearest.suggestion", "nearest.distance")
    )


def _listed(array_expr: str) -> str:
    return f"array_join(sort_array({array_expr}), '|')"


def staged_header_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report each staged file's columns, to help fix files rejected for an invalid header."""
    snapshot = Snapshot(spark, snapshot_dir)
    return describe_headers(
        snapshot.staged, chunks=read_stored_chunks(snapshot.chunks, STAGED_COPY)
    )


def header_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the uploads that changed a client's schema, with the columns added or removed."""
    return find_layout_changes(Snapshot(spark, snapshot_dir).uploads)


def header_name_suggestions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report unknown header names in client uploads, with the likely intended column for each."""
    return suggest_header_names(Snapshot(spark, snapshot_dir).uploads)
