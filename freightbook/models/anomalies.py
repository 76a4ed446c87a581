"""An audit queue: shipments ranked by how far their charges deviate from their peer group.

A peer group shares an account, service and currency. Each feature is converted to a z-score against
the peer group. The mean and standard deviation are leave-one-out, so an outlier cannot skew its own
baseline. For accounts with few shipments, the baseline shrinks toward the service-level statistics.
"""

from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.amounts import exact_sum
from freightbook.functions.sql import aliased_exprs
from freightbook.operators.joins import left_join_lookup
from freightbook.operators.ordering import with_row_number
from freightbook.reports.billing import IS_FREIGHT
from freightbook.sources.scratch import materialize
from freightbook.sources.snapshot import Snapshot

SERVICE_KEYS = ("servicetypecode", "currency")
PEER_GROUP_KEYS = ("childid", "accountnumber", *SERVICE_KEYS)
SHIPMENT_KEYS = (*PEER_GROUP_KEYS, "trackingnumber")

# Weight of the service-level prior, as an equivalent number of the account's shipments.
SERVICE_PRIOR_WEIGHT = 10
# Floor on the standard deviation, so that tiny differences do not produce large z-scores.
MIN_STDDEV = 0.03


def _share_of_charges(condition: str) -> str:
    return f"try_divide(sum(abs(chargeamount)) FILTER (WHERE {condition}), sum(abs(chargeamount)))"


def _share_of_list_price(amount_column: str) -> str:
    freight_filter = f"FILTER (WHERE {IS_FREIGHT} AND freightamt > 0)"
    return f"try_divide(sum(abs({amount_column})) {freight_filter}, sum(freightamt) {freight_filter})"


FEATURES = {
    "fuel_share": _share_of_charges("chargecategory = 'FUEL'"),
    "accessorial_share": _share_of_charges("chargecategory = 'ACCESSORIAL'"),
    "tax_share": _share_of_charges("chargecategory = 'TAX'"),
    "correction_share": _share_of_charges("chargecategory IN ('ADJUSTMENT', 'CREDIT')"),
    "discount_rate": _share_of_list_price("billeddiscountamt"),
    "charged_rate": _share_of_list_price("chargeamount"),
}


def rank_anomalous_shipments(facts: DataFrame) -> DataFrame:
    """Return each shipment with its ``anomaly_score``, ``audit_rank`` and most anomalous feature.

    The score is the Euclidean norm of the feature z-scores. Missing features, such as the discount
    of a shipment without a freight line, are ignored.
    """
    # log1p leaves small shares nearly unchanged and dampens outliers caused by misparsed amounts.
    log_features = {name: f"log1p({share})" for name, share in FEATURES.items()}
    shipments = (
        facts.filter("trackingnumber IS NOT NULL")
        .groupBy(*SHIPMENT_KEYS)
        .agg(
            *aliased_exprs(
                lines="count(*)", charge_total=exact_sum("chargeamount"), **log_features
            )
        )
    )
    shipments = materialize(shipments, "shipment-traits")
    z_scores = left_join_lookup(
        shipments, _compute_baselines(shipments), PEER_GROUP_KEYS
    ).select(
        *SHIPMENT_KEYS,
        "lines",
        "charge_total",
        "peers",
        *aliased_exprs(**{name: _z_score(name) for name in FEATURES}),
    )
    sum_of_squares = " + ".join(f"{name} * {name}" for name in FEATURES)
    magnitudes = ", ".join(
        f"struct(round(abs({name}), 6), '{name}' AS trait)" for name in FEATURES
    )
    scored = z_scores.select(
        "*",
        *aliased_exprs(
            anomaly_score=f"round(sqrt({sum_of_squares}), 4)",
            main_trait=f"greatest({magnitudes}).trait",
        ),
    ).drop(*FEATURES)
    audit_queue = materialize(scored, "shipment-scores").selectExpr(
        "*", "-anomaly_score AS urgency"
    )
    return with_row_number(audit_queue, ["urgency", *SHIPMENT_KEYS], "audit_rank").drop(
        "urgency"
    )


def _compute_baselines(shipments: DataFrame) -> DataFrame:
    """Return each feature's count, sum and sum of squares per peer group and for its service."""
    moments = {
        f"{name}_{moment}": aggregate
        for name in FEATURES
        for moment, aggregate in (
            ("count", f"count({name})"),
            ("sum", f"sum({name})"),
            ("squares", f"sum({name} * {name})"),
        )
    }
    peer_stats = shipments.groupBy(*PEER_GROUP_KEYS).agg(
        *aliased_exprs(peers="count(*) - 1", **moments)
    )
    service_stats = peer_stats.groupBy(*SERVICE_KEYS).agg(
        *aliased_exprs(**{f"service_{moment}": f"sum({moment})" for moment in moments})
    )
    return left_join_lookup(peer_stats, service_stats, SERVICE_KEYS)


def _z_score(feature: str) -> str:
    def smoothed_moment(moment: str, own_value: str) -> str:
        prior = f"try_divide(service_{feature}_{moment} - {own_value}, service_{feature}_count - 1)"
        total = f"{feature}_{moment} - {own_value} + {SERVICE_PRIOR_WEIGHT} * {prior}"
        return f"(({total}) / ({feature}_count - 1 + {SERVICE_PRIOR_WEIGHT}))"

    mean = smoothed_moment("sum", feature)
    variance = (
        f"{smoothed_moment('squares', f'{feature} * {feature}')} - pow({mean}, 2)"
    )
    stddev = f"sqrt(greatest({variance}, {MIN_STDDEV**2!r}D))"
    return f"nanvl(coalesce(({feature} - {mean}) / {stddev}, 0D), 0D)"


def score_charge_anomalies(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rank all shipments by how unusual their mix of charges, surcharges and discounts is."""
    return rank_anomalous_shipments(Snapshot(spark, snapshot_dir).facts)
