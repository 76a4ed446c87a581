"""Prediction of the carrier's list price from service, zone, weight and ship date.

Rate cards are multiplicative: a base rate per service, a zone factor, a weight curve and an annual
increase. The model is therefore a ridge regression on log price. It is fitted to the median of each
bucket of similar lines, which shrinks the training set and makes it robust to misparsed amounts.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.dates import readable_date
from freightbook.functions.sql import aliased_exprs
from freightbook.functions.text import normalized_code
from freightbook.models import IS_HELD_OUT
from freightbook.operators.joins import left_join_lookup
from freightbook.reports.billing import IS_FREIGHT
from freightbook.sources.scratch import materialize
from freightbook.sources.snapshot import Snapshot

RATE_INPUTS = ("servicetypecode", "zone", "billedweight", "weightunit", "shipdate")
POUNDS_PER_KILOGRAM = 2.20462

# Log prices are clamped to this magnitude so that exp() cannot underflow or overflow a double.
_LOG_LIMIT = 700

_POUNDS_PER_UNIT = (
    f"if({normalized_code('weightunit')} = 'KG', {POUNDS_PER_KILOGRAM}D, 1D)"
)
_LOG_POUNDS = f"log2(billedweight) + log2({_POUNDS_PER_UNIT})"
_CATEGORICAL_FEATURES = {
    "service": normalized_code("servicetypecode"),
    "distance": normalized_code("zone"),
    "tariff_year": f"string(year({readable_date('shipdate')}))",
}
# Quantize weights to steps of about one percent; weights in the same step get the same price.
_LOG_WEIGHT = f"rint(coalesce({_LOG_POUNDS}, 0D) * 64) / 64"
_INTERACTION_FEATURES = {
    "service_distance": "concat(service, '/', distance)",
    "service_weight": "concat(service, '/', string(floor(log_weight)))",
}


@dataclass(frozen=True)
class RateModel:
    """A fitted regression, or a constant log price if the training prices did not vary.

    The weight curve is a linear spline with knots (``bends``) at the integer log2 weights seen in
    training. Its first and last segments are extrapolated.
    """

    regression: PipelineModel | float
    bends: list[int]

    def price(self, lines: DataFrame) -> DataFrame:
        """Add ``expected_freight``, which is positive and finite for any input."""
        if isinstance(self.regression, float):
            return lines.selectExpr(
                "*", f"exp({self.regression!r}D) AS expected_freight"
            )
        clamped = f"least(greatest(prediction, -{_LOG_LIMIT}D), {_LOG_LIMIT}D)"
        # Score each distinct input once, then join the resulting rate card back to the lines.
        featurized = _with_base_features(lines)
        input_cols = [*_CATEGORICAL_FEATURES, "log_weight"]
        distinct_inputs = _with_derived_features(
            featurized.select(*input_cols).distinct(), self.bends
        )
        scored = self.regression.transform(distinct_inputs)
        rate_card = scored.selectExpr(
            *input_cols, f"exp({clamped}) AS expected_freight"
        )
        return left_join_lookup(
            featurized, materialize(rate_card, "rate-card"), input_cols
        ).drop(*input_cols)


def fit_rate_model(lines: DataFrame) -> RateModel:
    """Fit a model of ``freightamt`` to freight lines with a positive price and weight.

    The model has one coefficient per observed category, interaction and knot.
    """
    buckets = (
        _with_base_features(lines)
        .groupBy(
            *_CATEGORICAL_FEATURES, *aliased_exprs(weight_band="floor(log_weight * 3)")
        )
        .agg(
            *aliased_exprs(
                lines="count(*)",
                log_weight="approx_percentile(log_weight, 0.5, 200)",
                log_price="approx_percentile(ln(freightamt), 0.5, 200)",
            )
        )
    )
    buckets = materialize(buckets, "rate-cells")
    # A double has only about 2,100 binary exponents, which bounds the size of the collected set.
    min_log_price, max_log_price, weight_exponents = buckets.selectExpr(
        "min(log_price)", "max(log_price)", "collect_set(floor(log_weight))"
    ).first()
    if min_log_price == max_log_price:
        return RateModel(min_log_price or 0.0, [])

    knots = sorted(weight_exponents)[1:]
    categorical_cols = [*_CATEGORICAL_FEATURES, *_INTERACTION_FEATURES]
    index_cols = [f"{name}_code" for name in categorical_cols]
    one_hot_cols = [f"{name}_flags" for name in categorical_cols]
    spline_cols = ["log_weight", *(f"above_{index}" for index in range(len(knots)))]
    stages = [
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=one_hot_cols + spline_cols, outputCol="features"),
        LinearRegression(
            labelCol="log_price",
            weightCol="lines",
            regParam=1e-4,
            standardization=False,
        ),
    ]
    return RateModel(
        Pipeline(stages=stages).fit(_with_derived_features(buckets, knots)), knots
    )


def _with_base_features(lines: DataFrame) -> DataFrame:
    # The "=" prefix makes a null or empty code a valid category.
    prefixed = {
        name: f"concat_ws('', '=', {code})"
        for name, code in _CATEGORICAL_FEATURES.items()
    }
    return lines.select("*", *aliased_exprs(**prefixed, log_weight=_LOG_WEIGHT))


def _with_derived_features(df: DataFrame, knots: list[int]) -> DataFrame:
    hinges = {
        f"above_{index}": f"greatest(log_weight - {knot}, 0D)"
        for index, knot in enumerate(knots)
    }
    return df.select("*", *aliased_exprs(**_INTERACTION_FEATURES, **hinges))


def learn_freight_rates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each freight line with its expected price, for auditing invoices.

    The ``held_out`` batches are excluded from training, so they can be used to evaluate the model.
    """
    lines = (
        Snapshot(spark, snapshot_dir)
        .facts.filter(f"{IS_FREIGHT} AND freightamt > 0 AND billedweight > 0")
        .selectExpr(
            "controlno",
            "trackingnumber",
            *RATE_INPUTS,
            "freightamt",
            f"{IS_HELD_OUT} AS held_out",
        )
    )
    return fit_rate_model(lines.filter("NOT held_out")).price(lines)
