"""Jobs over staged records that are already parsed into fields, one row per record."""

from pyspark.sql import DataFrame, SparkSession

from freightbook import schemas
from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.amounts import clean_amount
from freightbook.functions.dates import readable_date
from freightbook.functions.sql import aliased_exprs
from freightbook.functions.text import is_missing_token, nullify_missing_token
from freightbook.operators.columns import (
    map_columns_to_array,
    with_columns_evaluated_once,
    transform_columns,
)
from freightbook.operators.facts import conform_to_fact_schema
from freightbook.operators.joins import flag_matching_keys, anti_join
from freightbook.operators.ledger import get_client_ids
from freightbook.operators.staged import deduplicate_by_control_number, is_feed_carrier
from freightbook.schemas import AMOUNT_COLUMNS, TEXT_COLUMNS
from freightbook.sources.scratch import materialize, new_scratch_path
from freightbook.sources.snapshot import Snapshot
from freightbook.sources.stores import Store
from freightbook.sources.table import Table

_AMOUNTS = map_columns_to_array(clean_amount, AMOUNT_COLUMNS)
_DATE_COLUMNS = ("invoicedate", "shipdate")

RECORD_KEY = ("staged_name", "record_no")
QUARANTINE_SCHEMA = (
    f"{schemas.PARSED_LINES_SCHEMA}, "
    "failures array<struct<column_name: string, reason: string, raw_value: string>>"
)


def select_loadable_batches(
    lines: DataFrame,
    registry: DataFrame,
    loaded_numbers: DataFrame,
    feed: FeedConfig = DEFAULT_FEED,
) -> DataFrame:
    """Return ``staged_name`` and ``batch`` of one valid file per control number not yet loaded.

    A file's control number comes from its first row. The file is valid if that row has the feed's
    carrier and a registered client, and no row has an unparseable amount. Rows are partially
    aggregated per file before the shuffle, regardless of file size.
    """
    has_invalid_amount = f"exists({_AMOUNTS}, amount -> amount IS NULL)"
    files = lines.groupBy("staged_name").agg(
        *aliased_exprs(
            controlno="min_by(controlno, record_no)",
            clientid="min_by(clientid, record_no)",
            own_carrier=f"min_by({is_feed_carrier('carrier', feed)}, record_no)",
            unreadable=f"bool_or({has_invalid_amount})",
        )
    )
    valid_files = files.filter(
        "own_carrier AND controlno IS NOT NULL AND NOT unreadable"
    ).join(get_client_ids(registry, "clientid"), "clientid", "left_semi")
    loadable = deduplicate_by_control_number(
        anti_join(valid_files, loaded_numbers.toDF("controlno"))
    )
    return materialize(
        loadable.selectExpr("staged_name", "controlno AS batch"), "accepted-batches"
    )


def conform_batches(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Return accepted files' fact rows, preceded by ``batch``, ``staged_name``, ``record_no``."""
    accepted = lines.join(batches, "staged_name")
    return conform_to_fact_schema(
        accepted, "controlno", "clientid", keep=["batch", *RECORD_KEY]
    )


def validate_lines(
    lines: DataFrame, registry: DataFrame, feed: FeedConfig = DEFAULT_FEED
) -> DataFrame:
    """Add cleaned ``amounts``, a ``valid`` flag, and ``failures`` (column, reason, raw value)."""
    flagged = flag_matching_keys(
        lines, get_client_ids(registry, "clientid"), "registered"
    )
    rules = [
        ("controlno", "no_number", "controlno IS NULL"),
        ("clientid", "unknown_client", "NOT registered"),
        ("carrier", "wrong_carrier", "NOT own_carrier"),
    ]
    for index, name in enumerate(AMOUNT_COLUMNS):
        rules.append((name, "bad_amount", f"get(amounts, {index}) IS NULL"))
    for index, name in enumerate(_DATE_COLUMNS):
        rules.append(
            (name, "bad_date", f"{name} IS NOT NULL AND get(dates, {index}) IS NULL")
        )
    failures = ", ".join(
        f"if({is_invalid}, struct('{name}' AS column_name, '{reason}' AS reason, "
        f"string({name}) AS raw_value), NULL)"
        for name, reason, is_invalid in rules
    )
    return with_columns_evaluated_once(
        flagged,
        own_carrier=is_feed_carrier("carrier", feed),
        amounts=_AMOUNTS,
        dates=map_columns_to_array(readable_date, _DATE_COLUMNS),
    ).selectExpr(
        *lines.columns,
        "amounts",
        f"NOT ({' OR '.join(is_invalid for _, _, is_invalid in rules)}) AS valid",
        f"array_compact(array({failures})) AS failures",
    )


def route_lines(
    lines: DataFrame,
    registry: DataFrame,
    accepted: Store,
    quarantine: Store,
    feed: FeedConfig = DEFAULT_FEED,
) -> None:
    """Write valid records to ``accepted`` as fact rows, and others unchanged to ``quarantine``."""
    validated = materialize(validate_lines(lines, registry, feed), "checked-lines")
    amounts = (
        f"amounts[{index}] AS {name}" for index, name in enumerate(AMOUNT_COLUMNS)
    )
    valid_lines = validated.filter("valid")
    quarantine.append(validated.filter("NOT valid"))
    accepted.append(
        valid_lines.selectExpr(
            "controlno", "clientid AS childid", *TEXT_COLUMNS, *amounts
        )
    )


def conform_parsed_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Accept or reject each parsed file as a whole, and return the accepted ones as fact rows."""
    snapshot = Snapshot(spark, snapshot_dir)
    loaded_numbers = snapshot.facts.select("controlno").distinct()
    batches = select_loadable_batches(
        snapshot.parsed_lines, snapshot.registry, loaded_numbers
    )
    return conform_batches(snapshot.parsed_lines, batches).drop("batch")


def quarantine_bad_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Quarantine individual invalid records instead of whole files; return one row per failure."""
    snapshot = Snapshot(spark, snapshot_dir)
    accepted = Table(spark, new_scratch_path(spark, "accepted"), schemas.FACTS_SCHEMA)
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"), QUARANTINE_SCHEMA)
    route_lines(snapshot.parsed_lines, snapshot.registry, accepted, quarantine)
    return quarantine.read().selectExpr(*RECORD_KEY, "inline(failures)")


def clean_amounts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Parse each record's ten amount columns as numbers and count the unparseable values."""
    amounts = Snapshot(spark, snapshot_dir).parsed_lines.select(
        *RECORD_KEY, *AMOUNT_COLUMNS
    )
    cleaned = transform_columns(amounts, clean_amount, AMOUNT_COLUMNS)
    invalid_count = " + ".join(f"int({name} IS NULL)" for name in AMOUNT_COLUMNS)
    return cleaned.selectExpr("*", f"{invalid_count} AS unreadable_amounts")


def nullify_tokens(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Replace placeholders such as N/A in text columns with null, and count them per record."""
    nullified_count = " + ".join(
        f"if({is_missing_token(name)}, 1, 0)" for name in TEXT_COLUMNS
    )
    return Snapshot(spark, snapshot_dir).parsed_lines.selectExpr(
        *RECORD_KEY,
        *(f"{nullify_missing_token(name)} AS {name}" for name in TEXT_COLUMNS),
        f"{nullified_count} AS nulled",
    )
