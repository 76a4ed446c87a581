"""Conversion of invoice records to fact table rows, and aggregation of those into batch totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.amounts import clean_amount, exact_sum, coalesce_total
from freightbook.functions.sql import aliased_exprs
from freightbook.operators.columns import with_columns_evaluated_once, transform_columns
from freightbook.operators.csv_files import (
    RECORDS,
    absent_names,
    parse_files,
    positions,
    read_records,
    with_fields,
)
from freightbook.operators.partitioning import process_by_file_size
from freightbook.schemas import AMOUNT_COLUMNS, INVOICE_COLUMNS

_IN_RECORD = f"exists(amounts_at, at -> {clean_amount('get(fields, at)')} IS NULL)"
# Whether any record of a parsed file has an unparseable amount at an index in ``amounts_at``.
HAS_BAD_AMOUNT = f"exists({RECORDS}, line -> {with_fields('line', _IN_RECORD)})"
LACKS_INVOICE_COLUMN = f"size({absent_names(INVOICE_COLUMNS)}) > 0"


def conform_to_fact_schema(
    records: DataFrame, controlno: str, childid: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and the 34 fact columns: the two given keys, cleaned amounts and raw text."""
    keys = [f"{controlno} AS controlno", f"{childid} AS childid"]
    projected = records.selectExpr(*keep, *keys, *INVOICE_COLUMNS)
    return transform_columns(projected, clean_amount, AMOUNT_COLUMNS)


def validate_originals(files: DataFrame, feed: FeedConfig = DEFAULT_FEED) -> DataFrame:
    """Add ``recordcount`` and ``sound``, which is true if the client file can be loaded as is."""
    parsed = parse_files(files, feed.upload_encoding)
    error_conditions = [
        "recordcount = 0",
        "repeats_name",
        LACKS_INVOICE_COLUMN,
        "malformed",
        HAS_BAD_AMOUNT,
    ]
    return with_columns_evaluated_once(
        parsed, amounts_at=positions(AMOUNT_COLUMNS)
    ).select(
        *files.columns,
        "recordcount",
        *aliased_exprs(sound=f"NOT ({' OR '.join(error_conditions)})"),
    )


def extract_facts_from_originals(
    files: DataFrame, feed: FeedConfig = DEFAULT_FEED
) -> DataFrame:
    """Extract fact rows from validated client files, keyed by ``controlno`` and ``client_id``."""
    keys = ["controlno", "client_id"]

    def extract_facts(file_subset: DataFrame, is_large: bool) -> DataFrame:
        parsed = parse_files(file_subset.select(*keys, "content"), feed.upload_encoding)
        return conform_to_fact_schema(
            read_records(parsed, keys, INVOICE_COLUMNS, deal_out=is_large), *keys
        )

    return process_by_file_size(files, extract_facts)


def compute_batch_totals(facts: DataFrame) -> DataFrame:
    """Return ``fact_rows`` and ``charge_total`` per ``controlno``."""
    return facts.groupBy("controlno").agg(
        *aliased_exprs(fact_rows="count(*)", charge_total=exact_sum("chargeamount"))
    )


def with_batch_totals(
    batches: DataFrame,
    facts: DataFrame,
    rows: str = "fact_rows",
    charge: str = "charge_total",
) -> DataFrame:
    """Add the fact row count and charge total per ``controlno``; both are 0 without fact rows."""
    totals = compute_batch_totals(facts).toDF("controlno", "_rows", "_charge")
    return batches.join(totals, "controlno", "left").select(
        *batches.columns,
        *aliased_exprs(
            **{rows: "coalesce(_rows, 0)", charge: coalesce_total("_charge")}
        ),
    )
