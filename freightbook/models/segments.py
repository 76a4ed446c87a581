"""Clustering of accounts into segments with similar shipping behavior."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.sql import aliased_exprs
from freightbook.functions.text import is_missing
from freightbook.operators.ordering import with_row_number
from freightbook.reports.billing import IS_FREIGHT
from freightbook.sources.scratch import materialize
from freightbook.sources.snapshot import Snapshot

HEAVY_WEIGHT_THRESHOLD = 20
SEGMENT_FEATURES = {
    "heavy_share": f"billedweight >= {HEAVY_WEIGHT_THRESHOLD}",
    "ground_share": f"NOT {is_missing('groundservicecode')}",
    "abroad_share": "shippercountry != recipientcountry",
}


def account_habits(facts: DataFrame) -> DataFrame:
    """Return each account's freight line count and its heavy, ground and international shares."""
    shares = {
        name: f"count_if({condition}) / count(*)"
        for name, condition in SEGMENT_FEATURES.items()
    }
    return (
        facts.filter(f"{IS_FREIGHT} AND accountnumber IS NOT NULL")
        .groupBy("accountnumber")
        .agg(*aliased_exprs(lines="count(*)", **shares))
    )


def assign_segments(
    accounts: DataFrame, num_segments: int = 4, starts: int = 3
) -> DataFrame:
    """Add ``segment``, using the best of ``starts`` k-means runs on the unscaled shares.

    If there are at most ``num_segments`` distinct feature vectors, each gets its own segment.
    """
    accounts = materialize(accounts, "account-habits")
    # Small accounts often have identical shares, so duplicates are clustered as one weighted point.
    profiles = accounts.groupBy(*SEGMENT_FEATURES).agg(
        *aliased_exprs(accounts="count(*)")
    )
    if profiles.count() <= num_segments:
        numbered = with_row_number(
            profiles.drop("accounts"), list(SEGMENT_FEATURES), "place", first=0
        )
        return accounts.join(numbered, list(SEGMENT_FEATURES)).selectExpr(
            *accounts.columns, "int(place) AS segment"
        )
    assembler = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="features")
    points = assembler.transform(profiles)
    models = (_fit_kmeans(points, num_segments, seed) for seed in range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(accounts)).drop("features")


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    return KMeans(
        k=num_segments,
        weightCol="accounts",
        predictionCol="segment",
        initSteps=num_segments - 1,
        maxIter=100,
        tol=1e-4,
        seed=seed,
    ).fit(points)


def segment_accounts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Cluster accounts into four segments, so an account's rates can be compared with its peers'."""
    return assign_segments(account_habits(Snapshot(spark, snapshot_dir).facts))
