"""Intermediate results, written to the cluster's shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession

from freightbook.functions.sql import aliased_exprs

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_created_paths: set[str] = set()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, valid until the enclosing ``scratch_scope`` or the application exits."""
    return f"{_scope.get() or get_application_folder(spark)}/{label}-{uuid4().hex}"


def get_application_folder(spark: SparkSession) -> str:
    """Return the shared scratch folder, which exists until the application exits."""
    return _create_application_folder(spark.sparkContext, _get_shared_folder(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch folder for a block and delete it on exit, as streaming jobs require."""
    folder = new_scratch_path(spark, "scope")
    file_system, hadoop_path = _make_folder(spark.sparkContext, folder)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute the rows once, write them to scratch storage and read them back.

    This truncates the lineage, so recomputation cannot change the result. It also gives Spark an
    accurate size, so a later join broadcasts the rows only if they are small and otherwise splits
    skewed keys.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """``materialize`` the rows and collect aggregate metrics without running an extra job."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *aliased_exprs(**aggregates)), label),
        observation.get,
    )


def write_new_parquet(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Write Parquet to a folder that must not exist yet, and track it as created by this run."""
    rows.write.parquet(folder, partitionBy=partition_by)
    _created_paths.add(folder)


def remove_if_created_by_run(spark: SparkSession, paths: Iterable[str]) -> None:
    """Delete the given folders and files only if ``write_new_parquet`` created them in this run."""
    for path in paths:
        if {path, path.rpartition("/")[0]} & _created_paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
            file_system.delete(hadoop_path, True)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="freightbook-"))
    return context.getCheckpointDir()


@cache
def _create_application_folder(context: SparkContext, shared_folder: str) -> str:
    """Create a subfolder for this application that is deleted when the application exits."""
    folder = f"{shared_folder.rstrip('/')}/freightbook-{uuid4().hex}"
    file_system, hadoop_path = _make_folder(context, folder)
    file_system.deleteOnExit(hadoop_path)
    is_local_fs = file_system.getUri().getScheme() == "file"
    # Without a URI scheme, Arrow would treat a path on the default file system as a local path.
    return folder if is_local_fs else str(file_system.makeQualified(hadoop_path))


def _make_folder(context: SparkContext, folder: str) -> tuple[JavaObject, JavaObject]:
    file_system, path = _resolve_hadoop_path(context, folder)
    file_system.mkdirs(path)
    return file_system, path


def _resolve_hadoop_path(
    context: SparkContext, uri: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path
