"""Build a Spark session tuned for the feed. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A cell can hold a whole file, so the default batch of 4,096 rows could take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def build_session(app_name: str = "freightbook") -> SparkSession:
    """Get or create the session. Cluster and ``spark-submit`` settings override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = DEFAULT_CONFIG
) -> None:
    """Apply each default that is not already set on the session. Also runs when opening a feed."""
    for key, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark config values, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
