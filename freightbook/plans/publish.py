"""Publish the fact table for downstream use, cast to warehouse types or partitioned by month."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.amounts import exact_sum
from freightbook.functions.dates import readable_date, readable_timestamp
from freightbook.functions.sql import aliased_exprs
from freightbook.functions.text import readable_count
from freightbook.sources.monthly import MonthlyFacts
from freightbook.sources.scratch import new_scratch_path
from freightbook.sources.snapshot import Snapshot

TYPED_COLUMNS = {
    "invoicedate": readable_date,
    "shipdate": readable_date,
    "pieces": readable_count,
    "loadtimestamp": readable_timestamp,
}


def with_warehouse_types(
    facts: DataFrame, converters: Mapping[str, Callable[[str], str]] = TYPED_COLUMNS
) -> DataFrame:
    """Cast the columns in ``converters``: by default dates, piece counts and export timestamps.

    A value that fails to cast becomes null, and its column is listed in ``failed_columns``.
    """
    converted = facts.selectExpr(
        "*",
        *(f"{convert(name)} AS typed_{name}" for name, convert in converters.items()),
    )
    columns = [
        f"typed_{name} AS {name}" if name in converters else name
        for name in facts.columns
    ]
    failures = ", ".join(
        f"if({name} IS NOT NULL AND typed_{name} IS NULL, '{name}', NULL)"
        for name in converters
    )
    return converted.selectExpr(
        *columns, f"concat_ws('|', {failures}) AS failed_columns"
    )


def coerce_target_types(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Cast the fact table to warehouse types, listing the columns that fail to cast in each row."""
    return with_warehouse_types(Snapshot(spark, snapshot_dir).facts)


def publish_monthly_facts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish all months, republish the latest, and return totals of the published dataset."""
    facts = Snapshot(spark, snapshot_dir).facts
    dataset = MonthlyFacts(spark, new_scratch_path(spark, "monthly-facts"))
    dataset.publish(facts)
    if months := dataset.months():
        dataset.publish(facts, months[-1])
    return (
        dataset.read()
        .groupBy("invoice_month", "childid", "currency")
        .agg(
            *aliased_exprs(
                fact_rows="count(*)",
                batches="count(DISTINCT controlno)",
                charge_total=exact_sum("chargeamount"),
            )
        )
    )
