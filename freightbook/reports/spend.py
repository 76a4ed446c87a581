"""Spend reports by invoice, shipment, month and lane. Totals never mix currencies."""

from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.amounts import sum_totals, exact_sum
from freightbook.functions.dates import invoice_month, readable_date
from freightbook.functions.sql import (
    first_matching_label,
    aliased_exprs,
    sql_string_list,
)
from freightbook.functions.text import normalized_code
from freightbook.operators.joins import left_join_lookup
from freightbook.sources.scratch import materialize
from freightbook.sources.snapshot import Snapshot

CHARGE_CATEGORIES = ("FREIGHT", "FUEL", "ACCESSORIAL", "TAX", "ADJUSTMENT", "CREDIT")
LANE_COLUMNS = ("shippercountry", "shipperstate", "recipientcountry", "recipientstate")


def aggregate_invoices(facts: DataFrame) -> DataFrame:
    """Return the date, counts, debits and credits per client, invoice and currency."""
    invoice_keys = ["childid", "invoicenumber", "currency"]
    sum_exprs = {
        "debit_total": exact_sum("chargeamount", where="chargeamount > 0"),
        "credit_total": exact_sum("chargeamount", where="chargeamount < 0"),
    }
    # Pre-aggregate per shipment, because two distinct counts make Spark expand its input 3x.
    shipments = facts.groupBy(
        *invoice_keys, "controlno", "trackingnumber", "invoicedate"
    ).agg(*aliased_exprs(lines="count(*)", **sum_exprs))
    invoices = shipments.groupBy(*invoice_keys).agg(
        *aliased_exprs(
            invoice_date=f"min({readable_date('invoicedate')})",
            lines="sum(lines)",
            shipments="count(DISTINCT trackingnumber)",
            batches="count(DISTINCT controlno)",
            **{name: sum_totals(name) for name in sum_exprs},
        )
    )
    return invoices.select(
        "*", *aliased_exprs(charge_total="try_add(debit_total, credit_total)")
    )


def keep_latest_invoice_versions(facts: DataFrame) -> DataFrame:
    """Keep the rows of each invoice's highest-numbered batch and add a ``versions`` count.

    Rows with a null client, invoice or batch are unversioned and always kept.
    """
    invoice_keys = ["childid", "invoicenumber"]
    is_versioned = (
        "childid IS NOT NULL AND invoicenumber IS NOT NULL AND controlno IS NOT NULL"
    )
    # Few invoices are reissued, so joining only those often avoids shuffling the wide fact rows.
    reissued = (
        facts.filter(is_versioned)
        .groupBy(*invoice_keys)
        .agg(
            *aliased_exprs(issues="count(DISTINCT controlno)", latest="max(controlno)")
        )
        .filter("issues > 1")
    )
    return (
        facts.join(materialize(reissued, "reissued-invoices"), invoice_keys, "left")
        .filter("coalesce(controlno = latest, true)")
        .selectExpr(
            *facts.columns, f"if({is_versioned}, coalesce(issues, 1), NULL) AS versions"
        )
    )


def compute_shipment_costs(facts: DataFrame) -> DataFrame:
    """Sum charges by category for each client, shipment and currency, across all invoices."""
    category_sums = {
        category.lower(): exact_sum(
            "chargeamount", where=f"chargecategory = '{category}'"
        )
        for category in CHARGE_CATEGORIES
    }
    is_uncategorized = (
        f"coalesce(chargecategory NOT IN ({sql_string_list(CHARGE_CATEGORIES)}), true)"
    )
    return (
        facts.filter("trackingnumber IS NOT NULL")
        .groupBy("childid", "trackingnumber", "currency")
        .agg(
            *aliased_exprs(
                lines="count(*)",
                invoices="count(DISTINCT invoicenumber)",
                ship_date=f"min({readable_date('shipdate')})",
                **category_sums,
                uncategorized=exact_sum("chargeamount", where=is_uncategorized),
                charge_total=exact_sum("chargeamount"),
            )
        )
    )


def roll_up_spend(facts: DataFrame) -> DataFrame:
    """Sum spend and discounts by currency, client, month and service, with subtotals by ``grain``.

    Sums are rolled up from the finest grain. Distinct shipment counts are not additive, so they are
    computed separately on key-only rows, by counting each shipment's first occurrence in a group.
    """
    dimensions = ["currency", "childid", "invoice_month", "servicetypecode"]
    grains = {
        "service": dimensions,
        "month": dimensions[:3],
        "client": dimensions[:2],
        "currency": dimensions[:1],
    }
    sum_exprs = {
        "charge_total": exact_sum("chargeamount"),
        "list_total": exact_sum("freightamt"),
        "discount_total": exact_sum("abs(billeddiscountamt)"),
    }
    grain = first_matching_label(
        currency="grouping(childid) = 1",
        client="grouping(invoice_month) = 1",
        month="grouping(servicetypecode) = 1",
        otherwise="service",
    )

    def aggregate_all_grains(df: DataFrame, **agg_exprs: str) -> DataFrame:
        grouped = df.groupingSets(list(grains.values()), *dimensions)
        return grouped.agg(*aliased_exprs(grain=grain, **agg_exprs))

    facts_with_month = facts.select("*", *aliased_exprs(invoice_month=invoice_month()))
    service_totals = facts_with_month.groupBy(*dimensions).agg(
        *aliased_exprs(lines="count(*)", **sum_exprs)
    )
    spend = aggregate_all_grains(
        service_totals, lines="sum(lines)", **{n: sum_totals(n) for n in sum_exprs}
    )
    occurrences = _flag_first_shipment_occurrences(facts_with_month, dimensions, grains)
    when_clauses = " ".join(
        f"WHEN '{name}' THEN count_if(first_in_{name})" for name in grains
    )
    shipment_counts = aggregate_all_grains(
        occurrences, shipments=f"CASE ({grain}) {when_clauses} END"
    )
    join_keys = ["grain", *dimensions]
    report = left_join_lookup(spend, shipment_counts, join_keys).fillna(
        {"shipments": 0}
    )
    return report.select(*join_keys, "lines", "shipments", *sum_exprs)


def _flag_first_shipment_occurrences(
    df: DataFrame, dimensions: list[str], grains: dict[str, list[str]]
) -> DataFrame:
    """Return one row per shipment and ``dimensions`` group, with ``first_in_<grain>`` flags.

    Each task shuffles a shipment once, along with the set of groups it occurs in. This bounds skew:
    even for a placeholder tracking number on very many lines, the set is no larger than the number
    of groups in the report. In sorted order, a group is the first of a grain unless the previous
    group matches it on that grain's columns.
    """

    def is_first_expr(columns: list[str]) -> str:
        matches_previous = " AND ".join(
            f"own.{name} <=> before.{name}" for name in columns
        )
        return f"before IS NULL OR NOT ({matches_previous})"

    adjacent_pairs = "transform(groups, (own, at) -> struct(own AS own, get(groups, at - 1) AS before))"
    flags = {
        f"first_in_{grain}": is_first_expr(columns) for grain, columns in grains.items()
    }
    return (
        df.filter("trackingnumber IS NOT NULL")
        .groupBy("trackingnumber")
        .agg(
            *aliased_exprs(
                groups=f"sort_array(collect_set(struct({', '.join(dimensions)})))"
            )
        )
        .selectExpr(f"inline({adjacent_pairs})")
        .select("own.*", *aliased_exprs(**flags))
    )


def rank_lanes(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` lanes by spend for each client and currency.

    Spark applies the rank limit within each task before the window shuffle.
    """
    order_by = ", ".join(
        ["charge_total DESC", *(f"{name} NULLS LAST" for name in LANE_COLUMNS)]
    )
    rank_expr = f"row_number() OVER (PARTITION BY childid, currency ORDER BY {order_by}) AS lane_rank"
    return (
        facts.groupBy("childid", "currency", *LANE_COLUMNS)
        .agg(*aliased_exprs(lines="count(*)", charge_total=exact_sum("chargeamount")))
        .groupBy(
            "childid",
            "currency",
            *aliased_exprs(**{name: normalized_code(name) for name in LANE_COLUMNS}),
        )
        .agg(
            *aliased_exprs(lines="sum(lines)", charge_total=sum_totals("charge_total"))
        )
        .selectExpr(
            "childid", "currency", rank_expr, *LANE_COLUMNS, "lines", "charge_total"
        )
        .filter(f"lane_rank <= {top_n}")
    )


def invoice_totals(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rebuild invoice headers from the loaded charge lines."""
    return aggregate_invoices(Snapshot(spark, snapshot_dir).facts)


def latest_invoice_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the charge lines of each invoice's latest version."""
    return keep_latest_invoice_versions(Snapshot(spark, snapshot_dir).facts)


def shipment_costs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the total cost of each shipment."""
    return compute_shipment_costs(Snapshot(spark, snapshot_dir).facts)


def monthly_spend_rollup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report monthly spend and discounts by client and service, with subtotals."""
    return roll_up_spend(Snapshot(spark, snapshot_dir).facts)


def top_lanes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report each client's top ten lanes by spend, for rate negotiations."""
    return rank_lanes(Snapshot(spark, snapshot_dir).facts)
