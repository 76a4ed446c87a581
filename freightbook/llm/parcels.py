"""Block-level message passing for graph joins, shuffling one row per block instead of one per edge.

A *message* is a row with a ``block`` id and a binary column of fixed-size NumPy ``records`` for that
block. Spark shuffles and joins messages by block, and each task processes the records as arrays.
A vector needed by many edges of a block is therefore sent to it only once. State that persists
between joins is not shuffled: it is written to a ``BlockStore``, and each task reads only its block.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F

from freightbook.llm.arrays import pack, positions_within_rows, run_offsets, unpack
from freightbook.llm.runtime import SHUFFLE_CLEANUP_CONF
from freightbook.session import settings
from freightbook.sources.folders import open_location
from freightbook.sources.scratch import (
    remove_if_created_by_run,
    new_scratch_path,
    write_new_parquet,
)

MESSAGE_SCHEMA = "block int, records binary"
# State carried between iterations. ``unsettled`` counts the entries that have not converged.
STATE_SCHEMA = f"{MESSAGE_SCHEMA}, unsettled bigint"

# A function of a block id and the messages sent to that block.
BlockStep = Callable[[int, pa.Table], pa.Table]


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array of ``dtype``, taking its length from the first field."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_messages(records: np.ndarray, blocks: np.ndarray) -> pa.Table:
    """Pack records into one message per destination block, in ascending block order."""
    order = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(blocks[order])
    block_ids = pa.array(blocks[order[offsets[:-1]]], pa.int32())
    return pa.table({"block": block_ids, "records": pack(records.take(order), offsets)})


def keep(records: np.ndarray, block: int, num_unconverged: int) -> pa.Table:
    """Pack a block's records into a ``STATE_SCHEMA`` row."""
    message = pack_messages(records, np.full(len(records), block))
    return message.append_column("unsettled", pa.array([num_unconverged], pa.int64()))


def unpack_messages(
    messages: pa.Table, dtype: np.dtype, column: str = "records"
) -> np.ndarray:
    """Unpack the records of all messages into a single array."""
    return unpack(messages[column], dtype)[0]


def map_blocks(
    spark: SparkSession,
    blocks: int,
    step: Callable[[int], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``step`` to each block id, with one task per block."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["id"].to_pylist():
                yield from step(block).to_batches()

    return spark.range(blocks, numPartitions=blocks).mapInArrow(map_partition, schema)


def group_by_block(df: DataFrame, blocks: int) -> GroupedData:
    """Group rows with one partition per block. Hash partitioning so few keys would cause skew."""
    return df.repartitionById(blocks, "block").groupBy("block")


def at_blocks(
    sent: DataFrame, blocks: int, step: BlockStep, schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    """Apply ``step`` to every block and its incoming messages, including blocks that receive none."""

    def apply_step(messages: pa.Table) -> pa.Table:
        return step(messages["block"][0].as_py(), messages.drop_null())

    placeholders = sent.sparkSession.range(blocks, numPartitions=1).selectExpr(
        "int(id) AS block"
    )
    with_placeholders = sent.unionByName(placeholders, allowMissingColumns=True)
    return group_by_block(with_placeholders, blocks).applyInArrow(apply_step, schema)


def join_parcels(
    held: DataFrame,
    sent: DataFrame,
    blocks: int,
    step: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Cogroup two message DataFrames by block and apply ``step`` to each pair of groups."""
    cogrouped = group_by_block(held, blocks).cogroup(group_by_block(sent, blocks))
    return cogrouped.applyInArrow(lambda left, right: step(left, right), MESSAGE_SCHEMA)


def top_k_indices(
    group_ids: np.ndarray, item_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` distinct items, by group and descending score.

    Group ids must be small non-negative integers. Ties are broken by the smaller item id.
    """
    pair_keys = (
        group_ids.astype(np.int64) * (int(item_ids.max(initial=0)) + 1) + item_ids
    )
    order = np.argsort(pair_keys)
    order = order[run_offsets(pair_keys[order])[:-1]]
    order = order[np.argsort(-scores[order], kind="stable")]
    ranked = np.sort(group_ids[order].astype(np.int64) << 32 | np.arange(len(order)))
    is_top_k = positions_within_rows(np.diff(run_offsets(ranked >> 32))) < k
    return order[ranked[is_top_k] & 0xFFFFFFFF]


@dataclass(frozen=True)
class BlockStore:
    """Messages stored as Parquet in a ``folder`` on shared storage, partitioned by block."""

    folder: str

    def put(self, messages: DataFrame) -> None:
        """Write messages to a new store and clean up the shuffle files that produced them."""
        with settings(messages.sparkSession, SHUFFLE_CLEANUP_CONF):
            write_new_parquet(messages, self.folder, partition_by="block")

    def get(self, block: int, dtype: np.dtype) -> np.ndarray:
        """Read one block's records from within the task that processes it."""
        file_system, root = open_location(self.folder)
        messages = pq.read_table(
            f"{root}/block={block}", columns=["records"], filesystem=file_system
        )
        return unpack_messages(messages, dtype)


class IterationState:
    """An iteration's ``state``, stored in a ``BlockStore``. Each step replaces the previous files."""

    def __init__(self, state: DataFrame, label: str):
        self._folder = new_scratch_path(state.sparkSession, label)
        self._round = 0
        self.advance(state)

    def advance(self, state: DataFrame) -> None:
        """Write the next state and record its count of unconverged entries in ``unsettled``."""
        spark = state.sparkSession
        observation = Observation()
        store = BlockStore(f"{self._folder}/{self._round + 1}")
        store.put(state.observe(observation, F.sum("unsettled").alias("unsettled")))
        remove_if_created_by_run(spark, [f"{self._folder}/{self._round}"])
        self._round += 1
        self.state = store
        self.unsettled = observation.get["unsettled"] or 0
