"""Tests that evaluate the models on held-out and unseen data."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from freightbook import schemas
from freightbook.models.anomalies import (
    rank_anomalous_shipments,
    score_charge_anomalies,
)
from freightbook.models.categories import learn_charge_categories, predict_categories
from freightbook.models.rates import RATE_INPUTS, fit_rate_model, learn_freight_rates
from freightbook.models.segments import (
    SEGMENT_FEATURES,
    assign_segments,
    segment_accounts,
)
from tests.support import arrow_table, fact_row, make_df, to_sorted_tuples


@pytest.fixture
def feed_of(tmp_path):
    def write_feed(facts):
        pq.write_table(
            arrow_table(schemas.FACTS_SCHEMA, facts), tmp_path / "invoice_facts.parquet"
        )
        return str(tmp_path)

    return write_feed


def test_recovers_known_rate_card_without_training_on_held_out_batches(spark, feed_of):
    rng, rows, list_prices = random.Random(6), [], {}
    for index in range(3000):
        service = rng.choice("ab")
        zone = rng.randrange(2, 6)
        pounds = rng.uniform(1, 90)
        price = list_prices[str(index)] = (
            {"a": 1, "b": 4}[service] * (3 + zone) * (1 + pounds / 20)
        )
        controlno = None if index % 7 == 0 else index
        is_corrupted = controlno is None or controlno % 5 == 0 or rng.random() < 0.005
        unit, units_per_pound = rng.choice([("LB", 1), (None, 1), (" kg", 0.4536)])
        rows.append(
            fact_row(
                controlno=controlno, trackingnumber=str(index), chargecategory="FREIGHT"
            )
            | {"servicetypecode": service, "zone": str(zone), "weightunit": unit}
            | {
                "billedweight": pounds * units_per_pound,
                "freightamt": 9999.0 if is_corrupted else price,
            }
        )

    held_out_pdf = (
        learn_freight_rates(spark, feed_of(rows)).where("held_out").toPandas()
    )

    relative_errors = (
        held_out_pdf.expected_freight / held_out_pdf.trackingnumber.map(list_prices) - 1
    ).abs()
    assert relative_errors.median() < 0.02


def test_predicted_prices_match_rate_card_across_weight_range(spark):
    def make_lines_df(weights):
        rows = [
            fact_row(billedweight=pounds, freightamt=2 + pounds) for pounds in weights
        ]
        return make_df(spark, schemas.FACTS_SCHEMA, rows)

    model = fit_rate_model(make_lines_df(np.geomspace(0.1, 20_000, 3000)))
    priced_df = model.price(
        make_lines_df([0.1, 0.5, 3.0, 70.0, 5000.0, 10_000.0, 20_000.0, 30_000.0])
    )
    for (ratio,) in to_sorted_tuples(priced_df, "expected_freight / freightamt"):
        assert ratio == pytest.approx(1, abs=0.05)


def test_rate_model_beats_per_service_median_baseline(spark, sample_feed):
    lines_pdf = learn_freight_rates(spark, sample_feed).toPandas()
    train = lines_pdf[~lines_pdf.held_out]
    test = lines_pdf[lines_pdf.held_out]
    medians = train.groupby("servicetypecode").freightamt.median()
    baseline = test.servicetypecode.map(medians).fillna(train.freightamt.median())

    def median_relative_error(predictions):
        return ((predictions - test.freightamt).abs() / test.freightamt).median()

    assert (
        median_relative_error(test.expected_freight)
        < median_relative_error(baseline) / 3
    )
    assert (
        lines_pdf.groupby(list(RATE_INPUTS), dropna=False)
        .expected_freight.nunique()
        .max()
        == 1
    )


@pytest.mark.parametrize("prices", [[], [5.0], [5.0, 1e300]])
def test_predicted_prices_are_positive_and_finite(spark, prices):
    train_rows = [fact_row(billedweight=price, freightamt=price) for price in prices]
    test_rows = [
        fact_row(billedweight=weight, zone="?", weightunit=" kg")
        for weight in (1e-4, 1e308)
    ]
    model = fit_rate_model(make_df(spark, schemas.FACTS_SCHEMA, train_rows))
    priced_df = model.price(make_df(spark, schemas.FACTS_SCHEMA, test_rows))
    assert [
        0 < price < np.inf
        for (price,) in to_sorted_tuples(priced_df, "expected_freight")
    ] == [True, True]


def test_category_model_beats_majority_class_baseline(spark, sample_feed):
    lines_pdf = learn_charge_categories(spark, sample_feed).toPandas()
    train, test = (
        lines_pdf[lines_pdf.row_role == role] for role in ("train", "held_out")
    )
    baseline_error_rate = (test.chargecategory != train.chargecategory.mode()[0]).mean()
    assert (
        test.chargecategory != test.predicted_category
    ).mean() < baseline_error_rate / 20
    assert set(lines_pdf.predicted_category) <= set(train.chargecategory)


def test_held_out_labels_do_not_leak_into_training(spark, feed_of):
    labels = [(1, "FUEL"), (5, "TAX"), (-10, "TAX"), (None, "TAX"), (5, None)]
    rows = [
        fact_row(controlno=n, chargedescription="Levy", chargecategory=label)
        for n, label in labels
    ]
    predictions_df = learn_charge_categories(
        spark, feed_of([*rows, fact_row(chargecategory="TAX")])
    )
    assert to_sorted_tuples(
        predictions_df.groupBy("row_role", "predicted_category").count()
    ) == [
        ("held_out", "FUEL", 3),
        ("train", "FUEL", 1),
        ("unlabeled", "FUEL", 1),
    ]


def test_classifies_unseen_descriptions_by_tokens(spark):
    training_counts = {
        ("Fuel levy", "FUEL"): 30,
        ("Fuel levy corrected", "FIX"): 2,
        ("Line haul", "BASE"): 40,
    }
    expected = {
        "": "BASE",
        "  FUEL LEVY ": "FUEL",
        "Fuel levy, corrected 123456": "FIX",
        "never seen": "BASE",
        "word " * 2000 + "fuel": "FUEL",
    }
    rows = [fact_row(chargedescription=description) for description in expected]
    for (description, category), count in training_counts.items():
        rows += [
            fact_row(chargedescription=description, chargecategory=category)
        ] * count
    lines_df = make_df(spark, schemas.FACTS_SCHEMA, rows)

    predictions_df = predict_categories(lines_df, "true").where(
        "chargecategory IS NULL"
    )

    assert (
        dict(
            to_sorted_tuples(predictions_df, "chargedescription", "predicted_category")
        )
        == expected
    )
    assert to_sorted_tuples(
        predict_categories(lines_df, "false"), "count(predicted_category)"
    ) == [(0,)]


def test_segments_are_compact_and_accounts_map_to_nearest_centroid(spark, sample_feed):
    accounts_pdf = segment_accounts(spark, sample_feed).toPandas()
    points = accounts_pdf[list(SEGMENT_FEATURES)].to_numpy()
    centroids = (
        accounts_pdf.groupby("segment")[list(SEGMENT_FEATURES)].mean().to_numpy()
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert set(accounts_pdf.segment) == {0, 1, 2, 3}
    assert (squared_distances.argmin(axis=1) == accounts_pdf.segment).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        < ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


def test_segments_recover_synthetic_shipping_profiles(spark, feed_of):
    rng = random.Random(8)
    base_row = fact_row(
        chargecategory="FREIGHT", groundservicecode="N/A", shippercountry="US"
    )
    profiles = {
        "plain": {},
        "heavy": {"billedweight": 20.0},
        "ground": {"groundservicecode": "015"},
        "abroad": {"recipientcountry": "us"},
    }
    rows = [base_row] + [
        base_row
        | {"accountnumber": f"{name} {account}"}
        | (overrides if rng.random() < 0.9 else {})
        for name, overrides in profiles.items()
        for account in range(15)
        for _ in range(40)
    ]

    accounts_df = segment_accounts(spark, feed_of(rows))

    pairs = set(
        to_sorted_tuples(accounts_df, "split_part(accountnumber, ' ', 1)", "segment")
    )
    assert sorted(segment for _, segment in pairs) == [0, 1, 2, 3]
    assert {name for name, _ in pairs} == profiles.keys()


@pytest.mark.parametrize("shares", [[0.0], [0.0, 0.001, 0.002, 1.0]])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, shares):
    rows = [dict.fromkeys(SEGMENT_FEATURES, share) for share in shares + [0.0] * 50]
    accounts_df = make_df(
        spark, ", ".join(f"{name} double" for name in SEGMENT_FEATURES), rows
    )
    pairs = to_sorted_tuples(
        assign_segments(accounts_df, starts=1)
        .select("segment", "heavy_share")
        .distinct()
    )
    assert [segment for segment, _ in pairs] == list(range(len(shares)))


def test_injected_anomalies_rank_first_in_audit_queue(spark):
    rng = random.Random(4)

    def make_shipment_rows(tracking_number, account, discount, fuel=10.0):
        keys = {"trackingnumber": tracking_number, "accountnumber": account}
        amounts = {"freightamt": 100.0, "billeddiscountamt": discount}
        return [
            fact_row(
                chargecategory="FREIGHT", chargeamount=100 - discount, **amounts, **keys
            ),
            fact_row(chargecategory="FUEL", chargeamount=fuel, **keys),
        ]

    rows = make_shipment_rows("discount lost", "large", 5.0) + make_shipment_rows(
        "fuel tripled", "small", 5.0, 30.0
    )
    for index in range(400):
        account, typical_discount = rng.choice([("large", 40), ("small", 5)])
        rows += make_shipment_rows(
            f"usual {index}", account, typical_discount + rng.uniform(-2, 2)
        )

    top_anomalies_df = rank_anomalous_shipments(
        make_df(spark, schemas.FACTS_SCHEMA, rows)
    ).where("audit_rank <= 2")

    assert to_sorted_tuples(top_anomalies_df, "trackingnumber", "main_trait") == [
        ("discount lost", "discount_rate"),
        ("fuel tripled", "fuel_share"),
    ]


def test_edge_case_shipments_get_finite_scores_and_unique_ranks(spark, awkward_feed):
    ranked_pdf = (
        score_charge_anomalies(spark, awkward_feed).toPandas().sort_values("audit_rank")
    )
    assert list(ranked_pdf.audit_rank) == list(range(1, len(ranked_pdf) + 1))
    assert (
        np.isfinite(ranked_pdf.anomaly_score).all()
        and ranked_pdf.anomaly_score.is_monotonic_decreasing
    )
