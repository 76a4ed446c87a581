"""Repartitioning helpers that spread expensive per-row work across all cores."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, struct, when

from freightbook.sources.scratch import materialize

# One task cleans and writes this many records of a file in about a second.
LARGE_FILE_RECORDS = 25_000
# This sample size keeps the error in partition size at about 2%.
SAMPLED_KEYS_PER_RANGE = 2_500
MOST_SAMPLED_KEYS = 1_000_000


def repartition_if_few_splits(
    rows: DataFrame, scan_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan, or rows derived from it, if its input splits would use under half the cores.

    Invoice text compresses so well that a day's uploads can be a single split. A large table already
    has enough splits and is read without a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = (rows if scan_df is None else scan_df).rdd.getNumPartitions()
    return rows.repartition(num_cores) if 2 * num_splits < num_cores else rows


def repartition_without_coalescing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, so AQE does not coalesce small partitions.

    Use this before a step whose output is far larger than its input.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def range_partition(
    rows: DataFrame, n_rows: int, num_partitions: int, *keys: str
) -> DataFrame:
    """Range-partition about ``n_rows`` rows by ascending ``keys`` into partitions of similar size.

    ``repartitionByRange`` recomputes every column of every row to draw its sample. This function
    samples only the key columns, which matters for wide rows.
    """
    sort_key = struct(*keys)
    assigned_df = rows.withColumn("_range", lit(0))
    if num_partitions > 1:
        bounds = _compute_range_bounds(
            rows.select(sort_key.alias("key")), n_rows, num_partitions
        )
        # Binary search for the number of bounds below the key, most significant bit first.
        for bit in reversed(range((num_partitions - 1).bit_length())):
            candidate_id = col("_range") + (1 << bit)
            range_id = when(
                get(bounds, candidate_id - 1) < sort_key, candidate_id
            ).otherwise(col("_range"))
            assigned_df = assigned_df.withColumn("_range", range_id)
    return assigned_df.repartitionById(num_partitions, "_range").drop("_range")


def process_by_file_size(
    files: DataFrame,
    transform: Callable[[DataFrame, bool], DataFrame],
    most_records: int | None = None,
) -> DataFrame:
    """Apply ``transform(files, is_large)`` to regular and large files separately, and union the results.

    Files are classified by ``recordcount``. Only large files are worth shuffling, to avoid straggler
    tasks. Pass ``most_records``, the maximum record count of any file, to skip the scan for large files.
    """
    regular_rows_df = transform(
        files.filter(f"recordcount <= {LARGE_FILE_RECORDS}"), False
    )
    large_files_df = files.filter(f"recordcount > {LARGE_FILE_RECORDS}")
    no_large_files = (
        large_files_df.isEmpty()
        if most_records is None
        else most_records <= LARGE_FILE_RECORDS
    )
    return (
        regular_rows_df
        if no_large_files
        else regular_rows_df.unionByName(transform(large_files_df, True))
    )


def _compute_range_bounds(keys: DataFrame, n_rows: int, num_partitions: int) -> Column:
    """Return the sorted upper ``key`` bounds of all partitions but the last; nulls if there are no keys."""
    sample_size = min(num_partitions * SAMPLED_KEYS_PER_RANGE, MOST_SAMPLED_KEYS)
    sample_df = keys.sample(fraction=sample_size / max(n_rows, sample_size), seed=0)
    bound_expr = f"get(keys, int((i * size(keys) - 1) DIV {num_partitions}))"
    bounds_df = sample_df.selectExpr(
        "sort_array(collect_list(key)) AS keys"
    ).selectExpr(
        f"transform(sequence(1L, {num_partitions - 1}L), i -> {bound_expr}) AS bounds"
    )
    return materialize(bounds_df, "range-bounds").scalar()
