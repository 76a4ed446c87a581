"""Batched greedy beam search over a nearest-neighbour graph that is partitioned across tasks.

Each query maintains a *beam* of its highest-scoring nodes. In each iteration, it visits all
unvisited nodes in the beam and fetches their neighbours. Each distinct neighbour is joined to its
vector and scored, and scores that reach the beam's minimum are sent back. A query finishes when its
beam has no unvisited nodes. Queries are shuffled to the graph's blocks: a block receives a query's
vector once, regardless of how many of its nodes the query needs.

Queries are processed in size-limited batches (*waves*), and each wave's shuffle files are freed
before the next one starts. Deferring a query to a later wave does not affect its results.
"""

from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightbook.functions.sql import aliased_exprs
from freightbook.llm.arrays import (
    lengths_to_offsets,
    positions_within_rows,
    run_offsets,
    splitmix64,
)
from freightbook.llm.nn_descent import GraphShape
from freightbook.llm.parcels import (
    MESSAGE_SCHEMA,
    STATE_SCHEMA,
    IterationState,
    BlockStore,
    BlockStep,
    build_records,
    at_blocks,
    top_k_indices,
    group_by_block,
    map_blocks,
    keep,
    unpack_messages,
    pack_messages,
)
from freightbook.llm.vectors import to_matrix, get_numpy_dtype

SCORES = "query bigint, node bigint, score double"
# A *home* is the partition that stores a query's beam. These limits cap the number of queries per
# home partition and the bytes it contributes to a wave.
QUERIES_PER_HOME = 4096
HOME_BYTES = 48 << 20
# Up to this many queries, a single task can serve a block. Above it, hot blocks are salted across
# several tasks (*lanes*), each of which gets about this many bytes of query-node pairs to score.
QUERIES_WITHOUT_LANES = 4096
LANE_BYTES = 32 << 20

# Schema of scoring requests: query-node pairs, plus the deduplicated queries they reference.
_ERRANDS = f"{MESSAGE_SCHEMA}, queries binary"
_SCORED_AT_ONCE = 512


class BeamSearch:
    """Beam search for rows with a contiguous ``query`` id, an ``embedding`` and a nullable ``node``.

    Each query is seeded with its own node, or one chosen by hash if that is null, and the next
    ``seeds - 1`` nodes.
    """

    def __init__(
        self,
        graph: BlockStore,
        shape: GraphShape,
        queries: DataFrame,
        beam: int,
        seeds: int,
    ):
        self._spark = queries.sparkSession
        n_queries = queries.count()
        parallelism = self._spark.sparkContext.defaultParallelism
        n_homes = max(ceil(n_queries / QUERIES_PER_HOME), min(n_queries, parallelism))
        bytes_per_home = min(ceil(shape.wave_bytes / n_homes), HOME_BYTES)
        self._step = step = _Step(
            graph,
            shape,
            n_queries,
            get_numpy_dtype(queries),
            n_homes,
            bytes_per_home,
            beam,
        )
        keyed_df = queries.select(
            "query",
            "embedding",
            *aliased_exprs(node="coalesce(node, -1)", block=f"int(query % {n_homes})"),
        )
        initial_df = group_by_block(keyed_df, n_homes).applyInArrow(
            lambda rows: step.start(rows, seeds), STATE_SCHEMA
        )
        self._beams = IterationState(initial_df, "beams")

    def finish(self, k: int) -> DataFrame:
        """Iterate until all queries finish, then return each one's top ``k`` nodes as ``SCORES`` rows."""
        beams, n_homes = self._beams, self._step.homes
        while beams.unsettled:
            step = replace(self._step, beams=beams.state)
            visits_df = map_blocks(self._spark, n_homes, step.visit)
            neighbours_df = self._at_nodes(
                visits_df, step.follow, step.shape.degree + 1
            )
            candidates_df = self._at_nodes(
                at_blocks(neighbours_df, n_homes, step.probe, _ERRANDS), step.score, 1
            )
            beams.advance(at_blocks(candidates_df, n_homes, step.merge, STATE_SCHEMA))
        step = replace(self._step, beams=beams.state)
        return map_blocks(self._spark, n_homes, lambda home: step.best(home, k), SCORES)

    def widen(self, beam: int) -> None:
        """Increase the beam width so that the search can resume from its current state."""
        old_step = replace(self._step, beams=self._beams.state)
        self._step = new_step = replace(self._step, beam=beam)
        widened_df = map_blocks(
            self._spark,
            new_step.homes,
            partial(new_step.take_over, old_step),
            STATE_SCHEMA,
        )
        self._beams.advance(widened_df)

    def _at_nodes(
        self, requests_df: DataFrame, step: BlockStep, expansion_factor: int
    ) -> DataFrame:
        """Join requests to the graph. ``step`` outputs ``expansion_factor`` bytes per input byte.

        Queries are similarly distributed across home partitions, so the size of one partition's
        message is enough to estimate the load on its target block.
        """
        n_blocks, salt_expr = self._step.shape.blocks, "0"
        if self._step.queries > QUERIES_WITHOUT_LANES:
            size_expr = " + ".join(
                f"length({column})" for column in requests_df.drop("block").columns
            )
            n_salts_expr = f"ceil(({size_expr}) / {LANE_BYTES} * {expansion_factor * self._step.homes})"
            salt_expr = f"pmod(xxhash64(records), {n_salts_expr})"
        salted_df = requests_df.select(
            "*", *aliased_exprs(task=f"int((block + {salt_expr}) % {n_blocks})")
        )
        grouped = salted_df.repartitionById(n_blocks, "task").groupBy("task", "block")
        return grouped.applyInArrow(
            lambda sent: step(sent["block"][0].as_py(), sent), MESSAGE_SCHEMA
        )


@dataclass(frozen=True)
class _Step:
    """Per-block logic for each stage of an iteration. Query q is in home partition q mod ``homes``."""

    graph: BlockStore
    shape: GraphShape
    queries: int
    entry: str
    homes: int
    share: int
    beam: int
    beams: BlockStore | None = None

    @property
    def _query(self) -> np.dtype:
        """Query record dtype: id, vector and the score threshold (``bar``) for entering its beam."""
        vector_type = self.entry, (self.shape.width,)
        return np.dtype(
            [("query", self._pair["query"]), ("bar", "f8"), ("vector", vector_type)]
        )

    @property
    def _beam(self) -> np.dtype:
        """Beam record dtype: nodes by descending score. A non-finite score marks an empty or seed slot."""
        slot_fields = {"nodes": self.shape.number, "scores": "f8", "unvisited": bool}
        return np.dtype(
            [
                ("of", self._query),
                *((n, t, (self.beam,)) for n, t in slot_fields.items()),
            ]
        )

    @property
    def _pair(self) -> np.dtype:
        return self.shape.record(query=np.int32 if self.queries < 2**31 else np.int64)

    @property
    def _links(self) -> np.dtype:
        links_type = self.shape.number, 2 * self.shape.degree
        return self.shape.record(query=self._pair["query"], links=links_type)

    @property
    def _find(self) -> np.dtype:
        return self.shape.record(query=self._pair["query"], score="f8")

    def start(self, rows: pa.Table, seeds: int) -> pa.Table:
        rows = rows.sort_by("query")
        query_ids = rows["query"].to_numpy()
        query_nodes = rows["node"].to_numpy()
        vectors = to_matrix(rows["embedding"], self.shape.width)
        beams = self._empty(build_records(self._query, query=query_ids, vector=vectors))
        hashed_nodes = (splitmix64(query_ids.astype(np.uint64)) >> 1).astype(
            np.int64
        ) % self.shape.nodes
        start_nodes = np.where(query_nodes < 0, hashed_nodes, query_nodes)
        beams["nodes"][:, :seeds] = (
            start_nodes[:, None] + np.arange(seeds)
        ) % self.shape.nodes
        beams["unvisited"][:, :seeds] = True
        return self._keep(beams)

    def take_over(self, old_step: "_Step", home: int) -> pa.Table:
        """Copy the beams of ``old_step`` into wider ones.

        All nodes are revisited, since neighbours below the old threshold may pass the new one.
        """
        old_beams = old_step.beams.get(home, old_step._beam)
        beams = self._empty(old_beams["of"])
        for field in ("nodes", "scores"):
            beams[field][:, : old_step.beam] = old_beams[field]
        beams["unvisited"] = beams["scores"] > -np.inf
        return self._keep(beams)

    def visit(self, home: int) -> pa.Table:
        """Send the id of each query in the current wave to the unvisited nodes in its beam."""
        beams = self.beams.get(home, self._beam)
        beams = beams.take(self._on_turn(beams))
        rows, slots = np.nonzero(beams["unvisited"])
        nodes = beams["nodes"][rows, slots]
        query_ids = beams["of"]["query"][rows]
        return pack_messages(
            build_records(self._pair, node=nodes, query=query_ids),
            nodes % self.shape.blocks,
        )

    def follow(self, block: int, sent: pa.Table) -> pa.Table:
        """Send each visited node's neighbours to the requesting query's home partition."""
        visits = unpack_messages(sent, self._pair)
        rows = visits["node"] // self.shape.blocks
        query_ids = visits["query"]
        neighbours = self.graph.get(block, self.shape.linked_node)["links"][rows]
        responses = build_records(
            self._links, node=visits["node"], query=query_ids, links=neighbours
        )
        return pack_messages(responses, query_ids % self.homes)

    def probe(self, home: int, sent: pa.Table) -> pa.Table:
        """Request scores for the neighbours, and for the visited nodes too since seeds start unscored."""
        queries = self.beams.get(home, self._beam)["of"]
        responses = unpack_messages(sent, self._links)
        candidate_nodes = np.column_stack([responses["node"], responses["links"]])
        rows = np.repeat(responses["query"] // self.homes, candidate_nodes.shape[1])
        return self._errands(queries, rows, candidate_nodes.ravel())

    def score(self, block: int, sent: pa.Table) -> pa.Table:
        """Compute exact scores and send the best that meet a query's threshold to its home partition."""
        queries, rows, nodes = self._read_errands(sent)
        node_vectors = self.graph.get(block, self.shape.linked_node)["vector"].copy()
        query_vectors = queries["vector"].astype(np.float64)
        node_rows = nodes // self.shape.blocks
        scores = np.zeros(len(rows))
        for start in range(0, len(rows), _SCORED_AT_ONCE):
            batch = slice(start, start + _SCORED_AT_ONCE)
            operands = query_vectors.take(rows[batch], 0), node_vectors.take(
                node_rows[batch], 0
            ).astype(np.float64)
            scores[batch] = np.einsum("ij,ij->i", *operands)
        passing_idx = np.flatnonzero(scores >= queries["bar"][rows])
        top_idx = passing_idx[
            top_k_indices(
                rows[passing_idx], nodes[passing_idx], scores[passing_idx], self.beam
            )
        ]
        query_ids = queries["query"][rows[top_idx]]
        candidates = build_records(
            self._find, query=query_ids, node=nodes[top_idx], score=scores[top_idx]
        )
        return pack_messages(candidates, query_ids % self.homes)

    def merge(self, home: int, sent: pa.Table) -> pa.Table:
        """Merge candidates into the current wave's beams, keeping the best. New nodes are unvisited."""
        all_beams = self.beams.get(home, self._beam).copy()
        candidates = unpack_messages(sent, self._find)
        active_rows = self._on_turn(all_beams)
        old_beams = all_beams.take(active_rows)
        candidate_rows = np.searchsorted(active_rows, candidates["query"] // self.homes)
        is_scored = old_beams["scores"] > -np.inf
        rows = np.concatenate([np.nonzero(is_scored)[0], candidate_rows])
        nodes = np.concatenate([old_beams["nodes"][is_scored], candidates["node"]])
        scores = np.concatenate([old_beams["scores"][is_scored], candidates["score"]])
        top_idx = top_k_indices(rows, nodes, scores, self.beam)
        pair_keys = rows * self.shape.nodes + nodes
        top_idx = top_idx[scores[top_idx] > -np.inf]
        slots = rows[top_idx], positions_within_rows(
            np.diff(run_offsets(rows[top_idx]))
        )
        beams = self._empty(old_beams["of"])
        beams["nodes"][slots], beams["scores"][slots] = nodes[top_idx], scores[top_idx]
        visited_keys = pair_keys[: is_scored.sum()]
        beams["unvisited"][slots] = ~np.isin(
            pair_keys[top_idx], visited_keys, assume_unique=True
        )
        all_beams[active_rows] = beams
        return self._keep(all_beams)

    def best(self, home: int, k: int) -> pa.Table:
        beams = self.beams.get(home, self._beam)
        slots = np.nonzero(beams["scores"][:, :k] > -np.inf)
        query_ids = beams["of"]["query"][slots[0]]
        nodes = beams["nodes"][slots]
        return build_scores_table(query_ids, nodes, beams["scores"][slots])

    def _on_turn(self, beams: np.ndarray) -> np.ndarray:
        """Return the row indices of the first unfinished queries, up to this partition's wave budget."""
        n_pairs = beams["unvisited"].sum(1) * (2 * self.shape.degree + 1)
        n_vectors = np.minimum(n_pairs, self.shape.blocks)
        byte_offsets = lengths_to_offsets(
            2 * n_pairs * self._pair.itemsize + n_vectors * self._query.itemsize
        )[:-1]
        return np.flatnonzero((n_pairs > 0) & (byte_offsets < self.share))

    def _errands(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> pa.Table:
        """Build deduplicated scoring requests that pair ``queries[rows[i]]`` with ``nodes[i]``."""
        rows, nodes = _distinct_pairs(rows, nodes, self.shape.nodes)
        blocks = nodes % self.shape.blocks
        messages = pack_messages(
            build_records(self._pair, node=nodes, query=queries["query"][rows]), blocks
        )
        rows, blocks = _distinct_pairs(rows, blocks, self.shape.blocks)
        return messages.append_column(
            "queries", pack_messages(queries[rows], blocks)["records"]
        )

    def _read_errands(
        self, sent: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode scoring requests from multiple senders. Inverse of ``_errands``."""
        pairs = unpack_messages(sent, self._pair)
        queries = unpack_messages(sent, self._query, "queries")
        query_ids, first_idx = np.unique(queries["query"], return_index=True)
        rows = np.searchsorted(query_ids, pairs["query"])
        return queries[first_idx], rows, pairs["node"]

    def _empty(self, queries: np.ndarray) -> np.ndarray:
        return build_records(self._beam, of=queries, scores=-np.inf)

    def _keep(self, beams: np.ndarray) -> pa.Table:
        beams["of"]["bar"] = beams["scores"][:, -1]
        return keep(
            beams, beams["of"]["query"][0] % self.homes, int(beams["unvisited"].sum())
        )


def build_scores_table(
    query_ids: np.ndarray, nodes: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Build an Arrow table with the ``SCORES`` schema."""
    columns = [query_ids.astype(np.int64), nodes.astype(np.int64), scores]
    return pa.table(columns, names=["query", "node", "score"])


def _distinct_pairs(
    rows: np.ndarray, values: np.ndarray, limit: int
) -> tuple[np.ndarray, ...]:
    """Deduplicate (row, value) pairs and sort them ascending. Values must be below ``limit``."""
    pair_keys = rows.astype(np.int64) * limit + values
    pair_keys.sort()
    return np.divmod(pair_keys[run_offsets(pair_keys)[:-1]], limit)
