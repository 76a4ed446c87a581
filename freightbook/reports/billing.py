"""Carrier billing audits: duplicate charges, discount mismatches, credits and billing lag."""

from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.amounts import to_money
from freightbook.functions.dates import readable_date
from freightbook.functions.sql import aliased_exprs
from freightbook.operators.columns import with_columns_evaluated_once
from freightbook.operators.joins import left_join_lookup, semi_join
from freightbook.sources.scratch import materialize
from freightbook.sources.snapshot import Snapshot

DISCOUNT_COLUMNS = ("voldiscamt", "earneddiscamt", "autodiscamt", "perfpriceamt")
IS_FREIGHT = "chargecategory = 'FREIGHT'"


def find_duplicate_charges(facts: DataFrame) -> DataFrame:
    """Find shipments with the same freight charge on several invoices, and the overbilled total."""
    charge_key = ["trackingnumber", "childid", "currency", "amount"]
    per_invoice = (
        facts.filter(f"{IS_FREIGHT} AND chargeamount > 0")
        .filter("trackingnumber IS NOT NULL AND invoicenumber IS NOT NULL")
        .select("*", *aliased_exprs(amount=to_money("chargeamount")))
        .groupBy(*charge_key, "invoicenumber")
        .agg(
            *aliased_exprs(
                lines="count(*)", billed_on=f"min({readable_date('invoicedate')})"
            )
        )
    )
    earliest_invoice = (
        "min(struct(billed_on IS NULL, billed_on, invoicenumber)).invoicenumber"
    )
    return (
        per_invoice.groupBy(*charge_key)
        .agg(
            *aliased_exprs(
                invoices="count(*)", lines="sum(lines)", first_invoice=earliest_invoice
            )
        )
        .filter("invoices > 1")
        .selectExpr(
            "childid",
            "* EXCEPT (childid)",
            "try_multiply(amount, invoices - 1) AS overbilled",
        )
    )


def find_discount_mismatches(facts: DataFrame) -> DataFrame:
    """Find freight lines whose discounts, percentage and net price disagree by more than 0.01.

    Discount signs are ignored because cleaning may have dropped them. All arithmetic is exact: the
    percentage is scaled to integer ten-thousandths and cross-multiplied to avoid division.
    """
    amounts = with_columns_evaluated_once(
        facts.filter(f"{IS_FREIGHT} AND freightamt > 0"),
        list_price=to_money("freightamt"),
        net_price=to_money("billednetfreightcharge"),
        discount=to_money("abs(billeddiscountamt)"),
        parts=" + ".join(to_money(f"abs({name})") for name in DISCOUNT_COLUMNS),
        percent_units=(
            f"try_cast(try_multiply({to_money('abs(billeddiscountpct)')}, 10000) AS DECIMAL(38, 0))"
        ),
    )
    percent_gap = (
        "try_multiply(percent_units, list_price) - try_multiply(discount, 1000000)"
    )
    return amounts.select(
        "controlno",
        "childid",
        "invoicenumber",
        "trackingnumber",
        *aliased_exprs(
            discount_gap="discount - parts",
            net_gap="net_price - (list_price - discount)",
            percent_wrong=f"coalesce(abs({percent_gap}) > try_multiply(list_price, 100), true)",
        ),
    ).filter("abs(discount_gap) > 0.01 OR abs(net_gap) > 0.01 OR percent_wrong")


def match_credits(facts: DataFrame) -> DataFrame:
    """As-of join each credit to its shipment's latest freight charge on or before the credit date.

    To avoid joining credits to every earlier charge, both are aggregated to one row per shipment
    and day, and a window forward-fills the best charge. The facts are scanned once for credits and
    once for freight. The credits are materialized so that Spark has size statistics for them.
    """
    shipment_key = ["trackingnumber", "childid", "currency"]
    billed_on = aliased_exprs(day=readable_date("invoicedate"))
    lines = facts.select(
        *shipment_key,
        "controlno",
        "invoicenumber",
        "invoicedate",
        "chargecategory",
        "chargeamount",
    )
    credits = lines.filter("chargecategory = 'CREDIT'").select("*", *billed_on)
    credits = materialize(credits, "credits")
    matchable_credits = credits.dropna(subset=shipment_key)
    freight = semi_join(
        lines.filter(IS_FREIGHT), matchable_credits.select(*shipment_key).distinct()
    )
    freight_and_credits = freight.select("*", *billed_on).union(matchable_credits)

    charge_struct = (
        "struct(-chargeamount, invoicenumber IS NULL, invoicenumber, chargeamount, day)"
    )
    daily_charges = freight_and_credits.groupBy(*shipment_key, "day").agg(
        *aliased_exprs(
            best=f"min({charge_struct}) FILTER (WHERE {IS_FREIGHT} AND day IS NOT NULL)"
        )
    )
    latest_charge = (
        f"last(best, true) OVER (PARTITION BY {', '.join(shipment_key)} ORDER BY day)"
    )
    matches = daily_charges.select(
        *shipment_key, "day", *aliased_exprs(charge=latest_charge)
    )
    return left_join_lookup(credits, matches, [*shipment_key, "day"]).select(
        "controlno",
        "childid",
        "trackingnumber",
        "invoicenumber",
        *aliased_exprs(
            credit_date="day",
            credit_amount=to_money("abs(chargeamount)"),
            charge_invoice="charge.invoicenumber",
            charge_amount=to_money("charge.chargeamount"),
            days_to_credit="datediff(day, charge.day)",
        ),
    )


def measure_billing_lag(facts: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Compute exact percentiles of days from shipping to billing, per client and invoice month.

    Percentiles come from a histogram with one row per lag in days, so the date range bounds its
    size.
    """
    dated_freight = with_columns_evaluated_once(
        facts.filter(IS_FREIGHT),
        billed_on=readable_date("invoicedate"),
        shipped_on=readable_date("shipdate"),
    )
    histogram = (
        dated_freight.filter("billed_on IS NOT NULL AND shipped_on IS NOT NULL")
        .selectExpr("*", "datediff(billed_on, shipped_on) AS days")
        .groupBy(
            "childid", *aliased_exprs(invoice_month="trunc(billed_on, 'MONTH')"), "days"
        )
        .agg(*aliased_exprs(lines="count(*)"))
    )
    month_window = "PARTITION BY childid, invoice_month"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(lines) OVER ({month_window} ORDER BY days) AS so_far",
        f"sum(lines) OVER ({month_window}) AS total",
    )
    return cumulative.groupBy("childid", "invoice_month").agg(
        *aliased_exprs(
            lines="sum(lines)",
            median_days="min(days) FILTER (WHERE so_far * 100 >= total * 50)",
            p95_days="min(days) FILTER (WHERE so_far * 100 >= total * 95)",
            max_days="max(days)",
            late_lines=f"sum(if(days > {late_after_days}, lines, 0))",
            early_lines="sum(if(days < 0, lines, 0))",
        )
    )


def duplicate_billing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report freight that was billed more than once, with the overbilled amount."""
    return find_duplicate_charges(Snapshot(spark, snapshot_dir).facts)


def discount_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report freight lines whose discount amounts do not reconcile."""
    return find_discount_mismatches(Snapshot(spark, snapshot_dir).facts)


def credit_matching(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the charge that each credit most likely refunds, and the days between the two."""
    return match_credits(Snapshot(spark, snapshot_dir).facts)


def billing_lag(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the lag between shipping and billing, and how often the carrier bills late."""
    return measure_billing_lag(Snapshot(spark, snapshot_dir).facts)
