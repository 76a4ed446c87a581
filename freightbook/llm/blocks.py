"""Corpus-wide lookups from blocks of documents, without shuffling a row per window or shingle.

A block partitions its distinct keys into hash buckets and sends each bucket one packed request. A
bucket responds to each request in the same key order, so responses can omit keys and positions.

With millions of blocks, requests would shrink to single keys, and a hot key would be sent to its
bucket millions of times. Blocks are therefore grouped into *regions* of bounded size. With multiple
regions, a request first goes to a *relay*, which merges one region's requests for a range of
buckets and forwards them as if it were a single block. This limits each task's fan-in to the number
of blocks in a region or the number of regions.

Block membership and row order depend only on row contents, so a task retried after executor loss
sends the same requests in the same order. Rows with identical id and text cannot be distinguished
this way, so when they would skew a block they are collapsed into one row with a count.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, isqrt
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from freightbook.functions.sql import aliased_exprs
from freightbook.llm.arrays import pack, run_offsets, unpack
from freightbook.llm.corpus import select_id_and_text
from freightbook.llm.runtime import prepare_session

BLOCK_BYTES = 2 << 20
BLOCKS_PER_TASK = 8
BLOCKS_PER_COUNTING_BUCKET = 4
BLOCKS_PER_REGION = 1 << 15
# Per-row overhead in addition to the text, so that empty texts also count toward block size.
ROW_BYTES = 32
# Expanding a deduplicated row is spread across tasks in batches of at most this many copies.
COPIES_AT_ONCE = 4096
# A shuffle has one piece per pair of tasks. Give tasks more blocks before pieces get this small.
SHUFFLE_PIECE_BYTES = 8 << 10

_BlockStep = Callable[[pa.Table, pa.Table], pa.Table]


class Exchange(Protocol):
    """The bucket and relay handlers for one type of request."""

    def judge(self, requests: pa.Table) -> pa.Table:
        """Compute a bucket's response to each of its requests."""

    def merge(self, requests: pa.Table) -> pa.Table:
        """Merge a ``relay``'s incoming requests into the requests that it forwards."""

    def hand_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        """Map the responses to a relay's merged requests back to its incoming requests."""


@dataclass(frozen=True)
class Blocks:
    """Rows of ``doc_id``, ``text`` and ``block``, shuffled once for all steps of a query.

    If the rows were deduplicated, each also has a ``copies`` column with its occurrence count.
    """

    rows: DataFrame
    count: int
    tasks: int
    regions: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Hash-partition the documents into blocks, scaling the block count with their size."""
        spark = docs.sparkSession
        prepare_session(spark)
        texts = select_id_and_text(docs)
        total_bytes, max_duplicate_bytes = _measure_text_bytes(texts)
        if max_duplicate_bytes > block_bytes:
            texts = texts.groupBy("doc_id", "text").agg(
                *aliased_exprs(copies="count(*)")
            )
        n_cores = spark.sparkContext.defaultParallelism
        n_blocks = max(n_cores, total_bytes // block_bytes)
        n_tasks_by_size = min(
            n_blocks // BLOCKS_PER_TASK, isqrt(total_bytes // SHUFFLE_PIECE_BYTES)
        )
        n_tasks = max(min(n_blocks, 4 * n_cores), n_tasks_by_size)
        block = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
        rows = texts.withColumn("block", block).repartition(n_tasks, "block")
        return cls(rows, n_blocks, n_tasks, regions=ceil(n_blocks / BLOCKS_PER_REGION))

    def with_answers(
        self, responses: DataFrame, step: _BlockStep, schema: str
    ) -> DataFrame:
        """Apply ``step(docs, responses)`` to each block, with its documents sorted by ``doc_id``."""

        def apply_sorted(docs: pa.Table, block_responses: pa.Table) -> pa.Table:
            return step(_sort_by_doc_id(docs), block_responses.sort_by("bucket"))

        responses_by_block = self._grouped(responses, "block")
        return (
            self.rows.groupBy("block")
            .cogroup(responses_by_block)
            .applyInArrow(apply_sorted, schema)
        )

    def per_document(
        self, responses: DataFrame, step: _BlockStep, schema: str
    ) -> DataFrame:
        """Run ``with_answers`` and restore duplicates, returning one row per input row.

        ``step`` must return one row per document.
        """
        if "copies" not in self.rows.columns:
            return self.with_answers(responses, step, schema)

        def apply_with_copies(docs: pa.Table, block_responses: pa.Table) -> pa.Table:
            return step(docs, block_responses).append_column("copies", docs["copies"])

        deduplicated = self.with_answers(
            responses, apply_with_copies, f"{schema}, copies long"
        )
        return _explode_copies(deduplicated, self.tasks)

    def answer(self, requests: DataFrame, exchange: Exchange, schema: str) -> DataFrame:
        """Compute responses to requests, each addressed to its target ``bucket // regions``."""

        def compute_responses(bucket_requests: DataFrame) -> DataFrame:
            by_bucket = self._grouped(bucket_requests, "bucket")
            return by_bucket.applyInArrow(lambda group: exchange.judge(group), schema)

        def route_responses(
            relay_requests: pa.Table, relay_responses: pa.Table
        ) -> pa.Table:
            return exchange.hand_back(relay_requests, relay_responses.sort_by("bucket"))

        if self.regions == 1:
            return compute_responses(requests)
        relay_expr = f"bucket * {self.regions} + block % {self.regions} AS relay"
        by_relay = self._grouped(requests.selectExpr("*", relay_expr), "relay")
        merged_requests = by_relay.applyInArrow(
            lambda group: exchange.merge(group), requests.schema
        )
        responses = self._grouped(compute_responses(merged_requests), "block")
        return by_relay.cogroup(responses).applyInArrow(route_responses, schema)

    def count_keys(self, extract_keys: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count uniformly hashed 64-bit keys corpus-wide, for use with ``lookup_corpus_counts``.

        A bucket compares only 32 bits of each key, so collisions occasionally inflate a count.
        Counts are never too low, and all blocks get the same count for the same key.
        """
        exchange = _KeyCountExchange(
            max(self.tasks, self.count // BLOCKS_PER_COUNTING_BUCKET), self.regions
        )
        requests = self.rows.groupBy("block").applyInArrow(
            lambda docs: exchange.ask(
                docs["block"][0], extract_keys(_sort_by_doc_id(docs))
            ),
            "block long, bucket long, keys binary, counts binary",
        )
        return self.answer(
            requests, exchange, "block long, bucket long, answers binary"
        )

    def _grouped(self, rows: DataFrame, key: str) -> GroupedData:
        return rows.repartition(self.tasks, key).groupBy(key)


def lookup_corpus_counts(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each key that this block submitted to ``count_keys``."""
    counts, _ = unpack(responses["answers"], np.uint32)
    return counts[np.unique(keys, return_inverse=True)[1]]


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Return the bucket of each 64-bit key. Sorted keys yield sorted buckets."""
    return ((keys >> 32) * np.uint64(buckets) >> 32).astype(np.int64)


def build_message_headers(
    sender: pa.Scalar, buckets: np.ndarray
) -> tuple[dict, np.ndarray]:
    """Return a ``block`` and ``bucket`` header per run of ``buckets``, plus the run offsets."""
    offsets = run_offsets(buckets)
    return {
        "block": pa.repeat(sender, len(offsets) - 1),
        "bucket": buckets[offsets[:-1]],
    }, offsets


@dataclass(frozen=True)
class _KeyCountExchange:
    """An exchange that counts keys. Only relays need all 64 bits of a key, to route it."""

    buckets: int
    regions: int

    def ask(self, block: pa.Scalar, keys: np.ndarray) -> pa.Table:
        keys, counts = np.unique(keys, return_counts=True)
        request_keys = keys if self.regions > 1 else keys.astype(np.uint32)
        return _build_count_messages(
            block,
            assign_buckets(keys, self.buckets) // self.regions,
            request_keys,
            counts,
        )

    def judge(self, requests: pa.Table) -> pa.Table:
        keys, offsets = unpack(requests["keys"], np.uint32)
        key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
        counts = pack(_sum_counts(requests, key_indices)[key_indices], offsets)
        return requests.select(["block", "bucket"]).append_column("answers", counts)

    def merge(self, requests: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            unpack(requests["keys"], np.uint64)[0], return_inverse=True
        )
        buckets = assign_buckets(keys, self.buckets)
        counts = _sum_counts(requests, key_indices)
        return _build_count_messages(
            requests["relay"][0], buckets, keys.astype(np.uint32), counts
        )

    def hand_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        keys, offsets = unpack(requests["keys"], np.uint64)
        counts = pack(lookup_corpus_counts(keys, responses), offsets)
        return requests.select(["block", "bucket"]).append_column("answers", counts)


def _build_count_messages(
    sender: pa.Scalar, buckets: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    headers, offsets = build_message_headers(sender, buckets)
    payload = {
        "keys": pack(keys, offsets),
        "counts": pack(counts.astype(np.uint32), offsets),
    }
    return pa.table(headers | payload)


def _sum_counts(requests: pa.Table, key_indices: np.ndarray) -> np.ndarray:
    counts, _ = unpack(requests["counts"], np.uint32)
    return (
        np.bincount(key_indices, counts)
        .clip(max=np.iinfo(np.uint32).max)
        .astype(np.uint32)
    )


def _sort_by_doc_id(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _measure_text_bytes(texts: DataFrame) -> tuple[int, int]:
    """Return the total bytes of all rows and the largest total for any duplicated ``doc_id``."""
    sizes_by_id = texts.groupBy("doc_id").agg(
        *aliased_exprs(
            n_rows="count(*)", size=f"sum(octet_length(text) + {ROW_BYTES}L)"
        )
    )
    total_bytes, max_duplicate_bytes = sizes_by_id.selectExpr(
        "sum(size)", "max(if(n_rows > 1, size, 0))"
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0


def _explode_copies(rows: DataFrame, n_tasks: int) -> DataFrame:
    """Repeat each row ``copies`` times, spreading large expansions across tasks to avoid skew."""
    batch_starts_expr = (
        f"explode(sequence(1L, copies, {COPIES_AT_ONCE}L)) AS first_copy"
    )
    batch_copies_expr = f"explode(sequence(first_copy, least(copies, first_copy + {COPIES_AT_ONCE - 1}))) AS copy"
    batches = rows.selectExpr("*", batch_starts_expr).repartition(n_tasks)
    return batches.selectExpr("*", batch_copies_expr).drop(
        "copies", "first_copy", "copy"
    )
