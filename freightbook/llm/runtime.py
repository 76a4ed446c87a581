"""Cluster runtime helpers: shipping code to executors, Arrow batch limits and checkpointing."""

import io
import zipfile
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import freightbook
from freightbook.session import apply_defaults, settings
from freightbook.sources.filesystem import Folder
from freightbook.sources.scratch import get_application_folder, materialize

# Keep batches small: a task needs tens of bytes of working memory per byte of input.
ARROW_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# Delete a write's shuffle files as soon as it completes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless already configured."""
    _ship_package(spark.sparkContext)
    apply_defaults(spark, ARROW_BATCH_DEFAULTS)


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays in a UDF that evaluates each row only once."""
    prepare_session(spark)
    # Mark it nondeterministic, or Spark inlines the call into every filter and projection using it.
    return arrow_udf(function, return_type).asNondeterministic()


def checkpoint_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up its upstream shuffle files."""
    with settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


@cache
def _ship_package(context: SparkContext) -> None:
    package_dir = Path(freightbook.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, get_application_folder(spark))
    folder.create("freightbook-tasks.zip", zip_buffer.getvalue())
    context.addPyFile(f"{folder.path}/freightbook-tasks.zip")
