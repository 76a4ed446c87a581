"""Test the sketch-based approximate aggregates against exact results."""

from freightbook import schemas
from freightbook.reports.overview import estimate_freight_quantiles, estimate_shipments
from tests.support import fact_row, make_df


def test_shipment_estimates_are_within_tolerance_at_every_grain(spark):
    facts_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "nullif(bigint(log10(id + 1)), 3) AS childid",
        "array('2024-01-05', '02/05/2024', 'never')[int(id % 3)] AS invoicedate",
        "if(id < 9, NULL, if(id < 99, '', string(id DIV 2))) AS trackingnumber",
    )
    facts_pdf = facts_df.toPandas().fillna({"childid": -1})
    facts_pdf["month"] = facts_pdf.invoicedate.map(
        {"2024-01-05": 1, "02/05/2024": 2, "never": 0}
    )

    estimates = estimate_shipments(facts_df).collect()

    assert len(estimates) == 6 * 3 + 6 + 1
    for row in estimates:
        group = facts_pdf
        if row.grain != "all":
            group = group[group.childid == (-1 if row.childid is None else row.childid)]
        if row.grain == "month":
            group = group[
                group.month == (row.invoice_month.month if row.invoice_month else 0)
            ]
        exact_count = group.trackingnumber.nunique()
        assert row.lines == len(group)
        assert abs(row.shipments - exact_count) <= 0.05 * exact_count


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark):
    freight_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "nullif(string(int(log2(id + 1))), '4') AS zone",
        "double(xxhash64(id) % 5000) AS chargeamount",
        "'FREIGHT' AS chargecategory",
    )
    fuel_df = make_df(
        spark, schemas.FACTS_SCHEMA, [fact_row(chargecategory="FUEL", chargeamount=1e9)]
    )
    freight_pdf = freight_df.toPandas().fillna("none")

    estimates = estimate_freight_quantiles(
        fuel_df.unionByName(freight_df, True)
    ).collect()

    assert len(estimates) == 18
    for row in estimates:
        values = freight_pdf.chargeamount[freight_pdf.zone == (row.zone or "none")]
        assert row.lines == len(values)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert (values == estimate).any()
            assert (values < estimate).mean() <= quantile + 0.005
            assert (values <= estimate).mean() >= quantile - 0.005
