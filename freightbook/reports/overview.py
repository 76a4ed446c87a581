"""Fast summary metrics over the full fact history, for dashboards and initial screening."""

from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.dates import invoice_month
from freightbook.functions.sql import first_matching_label, aliased_exprs
from freightbook.reports.billing import IS_FREIGHT
from freightbook.sources.snapshot import Snapshot

# 2^14 registers give a standard error of 0.8%, so an estimate is safely within 5%.
HLL_PRECISION_BITS = 14
# The rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 2000


def estimate_shipments(facts: DataFrame) -> DataFrame:
    """Estimate distinct shipments per client and month, per client and overall.

    Builds one HyperLogLog sketch per client and month, then unions them for the rollup levels.
    Tracking numbers are hashed first because the sketch ignores empty strings.
    """
    tracking_hash = "if(trackingnumber IS NULL, NULL, xxhash64(trackingnumber))"
    monthly_sketches = facts.groupBy(
        "childid", *aliased_exprs(invoice_month=invoice_month())
    ).agg(
        *aliased_exprs(
            lines="count(*)",
            sketch=f"hll_sketch_agg({tracking_hash}, {HLL_PRECISION_BITS})",
        )
    )
    grain = first_matching_label(
        all="grouping(childid) = 1",
        client="grouping(invoice_month) = 1",
        otherwise="month",
    )
    shipment_estimate = "hll_sketch_estimate(hll_union_agg(sketch))"
    return (
        monthly_sketches.rollup("childid", "invoice_month")
        .agg(
            *aliased_exprs(grain=grain, lines="sum(lines)", shipments=shipment_estimate)
        )
        .select("grain", "childid", "invoice_month", "lines", "shipments")
    )


def estimate_freight_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 freight charge per service, zone and currency."""
    quantiles = (
        f"approx_percentile(chargeamount, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        facts.filter(IS_FREIGHT)
        .groupBy("servicetypecode", "zone", "currency")
        .agg(*aliased_exprs(lines="count(*)", found=quantiles))
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
        )
    )


def find_high_volume_accounts(
    facts: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return accounts with at least 1 / ``share_denominator`` of the charge lines.

    Partial aggregation keeps the shuffle small enough to use exact counts.
    """
    account_lines = facts.filter("accountnumber IS NOT NULL")
    total_lines = account_lines.selectExpr("count(*)").scalar().alias("total_lines")
    return (
        account_lines.groupBy("accountnumber")
        .agg(*aliased_exprs(estimated_lines="count(*)"))
        .select("*", total_lines)
        .filter(f"estimated_lines * {share_denominator} >= total_lines")
    )


def flag_previously_loaded_shipments(
    incoming: DataFrame, facts: DataFrame
) -> DataFrame:
    """Each incoming tracking number, its line count, and whether it may have been loaded before.

    The history takes part as distinct 8-byte hashes. A known number is never missed; a new one is
    suspected only if its hash collides.
    """
    loaded_hashes = facts.filter("trackingnumber IS NOT NULL").selectExpr(
        "xxhash64(trackingnumber) AS code", "true AS seen"
    )
    return (
        incoming.filter("trackingnumber IS NOT NULL")
        .groupBy("trackingnumber")
        .agg(*aliased_exprs(lines="count(*)", code="xxhash64(trackingnumber)"))
        .join(loaded_hashes.distinct(), "code", "left")
        .selectExpr("trackingnumber", "lines", "seen IS NOT NULL AS maybe_loaded")
    )


def approx_shipment_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report approximate distinct shipment counts for dashboards."""
    return estimate_shipments(Snapshot(spark, snapshot_dir).facts)


def approx_charge_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report approximate freight charge percentiles as price benchmarks."""
    return estimate_freight_quantiles(Snapshot(spark, snapshot_dir).facts)


def heavy_accounts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the shipping accounts that produce a large share of all charge lines."""
    return find_high_volume_accounts(Snapshot(spark, snapshot_dir).facts)


def screen_known_shipments(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flag parsed shipments that need review because they may already be loaded."""
    snapshot = Snapshot(spark, snapshot_dir)
    return flag_previously_loaded_shipments(snapshot.parsed_lines, snapshot.facts)
