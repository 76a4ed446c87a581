"""Match documents against an ID list of any size without shuffling their text.

A small list is broadcast. A large one is partitioned to match the documents: an ID-only scan finds
the *scan range* (a fixed range of rows in one Parquet file) that contains each listed ID, and each
range's IDs are written to their own partition in shared storage. A task that reads a range also
reads its ID partition, which has at most one ID per row and never passes through the driver.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from freightbook.llm import corpus
from freightbook.llm.arrays import run_offsets
from freightbook.llm.runtime import make_arrow_udf, checkpoint_to_storage
from freightbook.operators.joins import flag_matching_keys
from freightbook.sources.folders import open_location
from freightbook.sources.scratch import new_scratch_path

STRETCH_ROWS = 1 << 20


def with_membership_flag(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, Column]:
    """Return the documents and a boolean column that is true where ``doc_id`` is in ``ids``.

    ``ids`` must be a materialized table of distinct ``doc_id`` values. Matching is null-safe, and
    rows with the same ID get the same result. The documents may gain helper columns; select
    ``quoted_columns`` of the input to drop them. If the list is too large to broadcast and the
    documents are not backed by Parquet files, they are checkpointed to Parquet first.
    """
    ids = ids.select(col("doc_id").cast("long").alias("doc_id"))
    if ids.count() <= corpus.MOST_ROWS_TO_BROADCAST:
        joined, found = corpus.join_lookup(
            docs, ids.withColumn("found", lit(True)), "found"
        )
        return joined, found.isNotNull()

    name = corpus.unique_column_name(docs, "stretch")
    try:
        docs_with_range = _with_scan_range(docs, name)
    except AnalysisException:
        docs_with_range = _with_scan_range(
            checkpoint_to_storage(docs, "documents"), name
        )
    keys = col(name).alias("stretch"), col("doc_id").cast("long").alias("doc_id")
    reader = _IdPartitionReader(
        _write_id_partitions(docs_with_range.select(*keys), ids)
    )

    def is_listed(scan_ranges: pa.Array, doc_ids: pa.Array) -> pa.Array:
        return reader.hold(scan_ranges.to_numpy(), doc_ids)

    return docs_with_range, make_arrow_udf(docs.sparkSession, is_listed, "boolean")(
        *keys
    )


def _with_scan_range(docs: DataFrame, name: str) -> DataFrame:
    """Add each row's scan range ID, which does not depend on how the scan is split into tasks."""
    metadata = docs.metadataColumn("_metadata")
    first_row = metadata["row_index"] - metadata["row_index"] % STRETCH_ROWS
    return docs.withColumn(name, xxhash64(metadata["file_path"], first_row))


def _write_id_partitions(doc_locations: DataFrame, ids: DataFrame) -> str:
    """Write the listed IDs, partitioned by scan range, and return the output folder.

    A range's unlisted IDs collapse into one placeholder row, so every range has a file. A task
    that cannot find its file then fails instead of treating the partition as empty.
    """
    folder = new_scratch_path(doc_locations.sparkSession, "listed-ids")
    flagged = flag_matching_keys(doc_locations.distinct(), ids, "listed")
    range_ids = flagged.selectExpr(
        "stretch", "listed", "if(listed, doc_id, NULL) AS doc_id"
    )
    range_ids.distinct().repartition("stretch").write.partitionBy("stretch").parquet(
        folder
    )
    return folder


class _IdPartitionReader:
    """Per-task reader of the ID list that caches the partition for the current scan range."""

    def __init__(self, folder: str):
        self._folder = folder
        self._stretch, self._ids = None, None

    def hold(self, scan_ranges: np.ndarray, doc_ids: pa.Array) -> pa.Array:
        offsets = run_offsets(scan_ranges)
        masks = [
            pc.is_in(
                doc_ids[start:end], self._share(scan_ranges[start]), skip_nulls=False
            )
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.chunked_array(masks, pa.bool_()).combine_chunks()

    def _share(self, scan_range: int) -> pa.Array:
        if scan_range != self._stretch:
            file_system, root = open_location(self._folder)
            partition = pq.read_table(
                f"{root}/stretch={scan_range}", filesystem=file_system
            )
            self._ids = partition["doc_id"].filter(partition["listed"]).combine_chunks()
            self._stretch = scan_range
        return self._ids
