"""Load transformations: validate staged files and convert them to fact table rows.

A file is accepted or rejected as a whole. Its first record determines which client it belongs to;
later records are loaded under their own keys, even if those differ.
"""

from pyspark.sql import DataFrame

from freightbook.config import DEFAULT_FEED, STAGED_ENCODING, FeedConfig
from freightbook.functions.amounts import exact_sum
from freightbook.functions.names import has_denied_token, has_staged_suffix
from freightbook.functions.sql import first_matching_label, aliased_exprs, text_literal
from freightbook.functions.text import normalized_code, readable_key
from freightbook.operators.columns import with_columns_evaluated_once
from freightbook.operators.csv_files import (
    absent_names,
    first_record_value,
    parse_files,
    read_records,
)
from freightbook.operators.facts import LACKS_INVOICE_COLUMN, conform_to_fact_schema
from freightbook.operators.joins import left_join_lookup, flag_matching_keys
from freightbook.operators.ledger import get_client_ids
from freightbook.schemas import AMOUNT_COLUMNS, FACT_COLUMNS, ROUTING_COLUMNS
from freightbook.sources.pieces import (
    IS_CORRUPT,
    ChunkedFileReader,
    first_record_aggregate,
)

# Ingest adds a ``clientid`` column, which is named ``childid`` in the fact table.
HEADER_RENAMES = {"clientid": "childid"}
LACKS_ROUTING_COLUMN = f"size({absent_names(ROUTING_COLUMNS)}) > 0"
_CHECKSUM = "xxhash64(content)"


def is_feed_carrier(carrier_expr: str, feed: FeedConfig) -> str:
    """Build a predicate matching the feed's carrier code, ignoring case and padding; false for null."""
    return f"({normalized_code(carrier_expr)} <=> {text_literal(feed.carrier.upper())})"


def parse_staged(staged: DataFrame) -> DataFrame:
    """Parse staged files, renaming header columns to match the fact table."""
    return parse_files(staged, STAGED_ENCODING, renames=HEADER_RENAMES)


def with_routing_columns(staged: DataFrame) -> DataFrame:
    """Parse staged files and add ``controlno``, ``childid`` and ``carrier_text`` from the first record."""
    first_record_df = with_columns_evaluated_once(
        parse_staged(staged),
        number_text=first_record_value("controlno"),
        client_text=first_record_value("childid"),
        carrier_text=first_record_value("carrier"),
    )
    return with_columns_evaluated_once(
        first_record_df,
        controlno=readable_key("number_text"),
        childid=readable_key("client_text"),
    )


def validate_staged_names(
    listing_df: DataFrame, ledger_names_df: DataFrame, feed: FeedConfig = DEFAULT_FEED
) -> DataFrame:
    """Add ``refusal``: the rejection reason based on the file name, or null if the name is accepted."""
    refusal_expr = first_matching_label(
        not_csv=f"NOT {has_staged_suffix(feed)}",
        denied_name=has_denied_token(feed),
        in_ledger="in_ledger",
    )
    flagged_df = flag_matching_keys(
        listing_df, ledger_names_df.toDF("staged_name"), "in_ledger"
    )
    return flagged_df.select(*listing_df.columns, *aliased_exprs(refusal=refusal_expr))


def inspect_staged(staged: DataFrame, feed: FeedConfig = DEFAULT_FEED) -> DataFrame:
    """Replace each file's ``content`` with metadata from its header and first record.

    ``routing_status`` is the first failed check, or null. Amounts are not validated at this
    stage, so ``has_bad_amount`` is always false.
    """
    routing_status_expr = first_matching_label(
        vanished="content IS NULL",
        duplicate_columns="repeats_name",
        malformed_csv="malformed",
        missing_required=LACKS_ROUTING_COLUMN,
        empty_file="recordcount = 0",
        bad_key="controlno IS NULL OR childid IS NULL",
        wrong_carrier_or_client=f"NOT {is_feed_carrier('carrier_text', feed)}",
    )
    return with_routing_columns(staged).select(
        *staged.drop("content").columns,
        "controlno",
        "childid",
        "recordcount",
        *aliased_exprs(
            checksum=_CHECKSUM,
            routing_status=routing_status_expr,
            lacks_column=LACKS_INVOICE_COLUMN,
            has_bad_amount="false",
        ),
    )


def flag_registered_and_loaded(
    files_df: DataFrame, registry_df: DataFrame, loaded_numbers_df: DataFrame
) -> DataFrame:
    """Flag ``registered`` clients and ``loaded`` control numbers. ``loaded_numbers_df`` must be distinct."""
    files_df = flag_matching_keys(
        files_df, get_client_ids(registry_df, "childid"), "registered"
    )
    return flag_matching_keys(
        files_df, loaded_numbers_df.toDF("controlno").dropna(), "loaded"
    )


def validate_staged_files(
    inspected_df: DataFrame, registry_df: DataFrame, loaded_numbers_df: DataFrame
) -> DataFrame:
    """Combine each file's inspection results into ``refusal``: the first rejection reason, or null."""
    fallback_reason_expr = first_matching_label(
        wrong_carrier_or_client="NOT registered",
        already_loaded="loaded",
        missing_columns="lacks_column",
        bad_amount="has_bad_amount",
    )
    return flag_registered_and_loaded(
        inspected_df, registry_df, loaded_numbers_df
    ).select(
        *inspected_df.drop("routing_status", "lacks_column", "has_bad_amount").columns,
        *aliased_exprs(refusal=f"coalesce(routing_status, {fallback_reason_expr})"),
    )


def candidate_rows(refetched_df: DataFrame, deal_out: bool = False) -> DataFrame:
    """Return the fact rows of inspected files, skipping any whose checksum changed since inspection."""
    verified_content_expr = f"if({_CHECKSUM} = checksum, content, NULL) AS content"
    return facts_of_staged(
        refetched_df.selectExpr("staged_name", verified_content_expr), deal_out
    )


def validate_staged_records(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each file's control number, record count, ``charge_total`` and ``refusal`` from row checks."""
    has_null_amount = " OR ".join(f"{name} IS NULL" for name in AMOUNT_COLUMNS)
    totals_df = records_df.groupBy("staged_name").agg(
        *aliased_exprs(
            rows_read="count(*)",
            has_bad_amount=f"bool_or({has_null_amount})",
            charge_total=exact_sum("chargeamount"),
        )
    )
    refusal_expr = first_matching_label(
        changed_meanwhile="NOT rows_read <=> recordcount", bad_amount="has_bad_amount"
    )
    return left_join_lookup(files_df, totals_df, ["staged_name"]).select(
        "staged_name",
        "controlno",
        "recordcount",
        "charge_total",
        *aliased_exprs(refusal=refusal_expr),
    )


def deduplicate_by_control_number(valid_df: DataFrame) -> DataFrame:
    """Keep one file per ``controlno``: the one whose ``staged_name`` sorts first."""
    non_key_columns = valid_df.drop("controlno").columns
    return valid_df.groupBy("controlno").agg(
        *aliased_exprs(
            **{name: f"min_by({name}, staged_name)" for name in non_key_columns}
        )
    )


def facts_of_staged(staged: DataFrame, deal_out: bool = False) -> DataFrame:
    """Convert files of any layout to fact rows with ``staged_name``. Unparseable amounts become null."""
    parsed_df = parse_staged(staged.select("staged_name", "content"))
    records_df = read_records(
        parsed_df, ["staged_name"], FACT_COLUMNS, deal_out=deal_out
    )
    return conform_to_fact_schema(
        records_df, readable_key("controlno"), readable_key("childid"), ["staged_name"]
    )


def stamped_numbers(staged: ChunkedFileReader) -> DataFrame:
    """Return ``staged_name``, ``size_bytes``, ``recordcount`` and the first record's ``controlno`` per file.

    ``controlno`` is null if it cannot be parsed, its column is missing or duplicated, or the file is malformed.
    """
    control_number_expr = (
        f"if({IS_CORRUPT}, NULL, {first_record_aggregate('controlno')})"
    )
    return staged.per_file(
        _with_stamped_control_number, controlno=control_number_expr
    ).select("staged_name", "controlno", "recordcount", "size_bytes")


def _with_stamped_control_number(staged: DataFrame) -> DataFrame:
    parsed_df = with_columns_evaluated_once(
        parse_staged(staged), number_text=first_record_value("controlno")
    )
    is_valid = "size(filter(names, name -> name = 'controlno')) = 1 AND NOT malformed"
    return with_columns_evaluated_once(
        parsed_df, controlno=f"if({is_valid}, {readable_key('number_text')}, NULL)"
    )
