"""Build a k-nearest-neighbour graph by inner product with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely a neighbour. Nodes start with random neighbour lists, and each
iteration runs four joins over packed blocks (see ``parcels``):

1. neighbour lists with their reverse edges, giving each node a *candidate set* of forward and
   reverse neighbours;
2. candidates with their vectors;
3. candidate sets with those vectors, to score the candidates pairwise (the local join);
4. neighbour lists with the pairs that outscore a list's worst entry.

A candidate set has ``2 * degree`` members regardless of its node's in-degree, and a block sends a
node at most ``degree`` edges or proposals, so hub nodes cause no task skew. All sampling is based on
hashes of node ids, so task retries are deterministic.

Each vector is in many candidate sets, so a full iteration would write many copies of it to disk at
once. Candidate sets are therefore processed in *waves*, and each wave's shuffle files are cleaned up
before the next.
"""

from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.sql import aliased_exprs
from freightbook.llm.arrays import positions_within_rows, run_offsets, splitmix64
from freightbook.llm.parcels import (
    MESSAGE_SCHEMA,
    STATE_SCHEMA,
    IterationState,
    BlockStore,
    build_records,
    at_blocks,
    top_k_indices,
    group_by_block,
    map_blocks,
    join_parcels,
    keep,
    unpack_messages,
    pack_messages,
)
from freightbook.llm.vectors import to_matrix

# Bytes that a wave may shuffle in addition to the size of the vectors themselves.
SPARE_BYTES = 256 << 20

# Candidate sets are scored in batches of this many bytes of vectors, to fit in the CPU cache.
_BATCH_BYTES = 1 << 20
# A task prunes its proposals to each node's top k once this many more have been buffered.
_LOOSE_PROPOSALS = 1 << 20
_LOOKED_UP_AT_ONCE = 8192


@dataclass(frozen=True)
class GraphShape:
    """Graph layout: ``nodes`` vectors of length ``width`` and dtype ``entry``. Node n is in block n % blocks."""

    nodes: int
    width: int
    entry: str
    degree: int
    blocks: int

    @property
    def number(self) -> type:
        """The integer type of a node id."""
        return np.int32 if self.nodes < 2**31 else np.int64

    @property
    def wave_bytes(self) -> int:
        """The approximate shuffle size of one wave of graph construction or search."""
        return self.nodes * self.bare_node.itemsize + SPARE_BYTES

    @property
    def bare_node(self) -> np.dtype:
        """The record dtype of a node without links."""
        return self.record(vector=(self.entry, self.width))

    @property
    def linked_node(self) -> np.dtype:
        """The record dtype of a node in the final graph, including its links."""
        return self.record(
            vector=(self.entry, self.width), links=(self.number, 2 * self.degree)
        )

    def record(self, **fields: type | str | tuple) -> np.dtype:
        """Build a structured dtype of ``node`` plus ``fields``, each a type or a (type, length) pair."""
        return np.dtype([("node", self.number), *fields.items()])


def pack_vectors(vectors: DataFrame, shape: GraphShape) -> DataFrame:
    """Pack rows of consecutive ``node`` ids and their ``embedding`` into ``shape.bare_node`` messages."""

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes = table["node"].to_numpy()
        matrix = to_matrix(table["embedding"], shape.width)
        return pack_messages(
            build_records(shape.bare_node, node=nodes, vector=matrix),
            nodes % shape.blocks,
        )

    with_block = vectors.select(
        "node", "embedding", *aliased_exprs(block=f"int(node % {shape.blocks})")
    )
    return group_by_block(with_block, shape.blocks).applyInArrow(
        pack_block, MESSAGE_SCHEMA
    )


def run_nn_descent(
    spark: SparkSession, vectors: BlockStore, shape: GraphShape, settled_share: float
) -> DataFrame:
    """Build the graph as ``shape.linked_node`` messages from the stored output of ``pack_vectors``.

    Iterates until one iteration leaves at least ``settled_share`` of all neighbour list entries
    unchanged. Each node's final candidate set becomes its links.
    """
    step, num_blocks = _DescentRound(shape, vectors, _count_waves(shape)), shape.blocks
    neighbour_lists = IterationState(
        map_blocks(spark, num_blocks, step.start, STATE_SCHEMA), "neighbour-lists"
    )
    wave_bounds = [shape.nodes * wave // step.waves for wave in range(step.waves + 1)]
    while True:
        step = replace(step, number=step.number + 1)
        if (
            neighbour_lists.unsettled
            <= (1 - settled_share) * shape.nodes * shape.degree
        ):
            step = replace(step, lists=neighbour_lists.state, turn=range(shape.nodes))
            return at_blocks(
                map_blocks(spark, num_blocks, step.reverse), num_blocks, step.link
            )
        for start, end in pairwise(wave_bounds):
            step = replace(step, lists=neighbour_lists.state, turn=range(start, end))
            reversed_edges = map_blocks(spark, num_blocks, step.reverse)
            candidate_sets = at_blocks(reversed_edges, num_blocks, step.encircle)
            requests = at_blocks(reversed_edges, num_blocks, step.ask)
            candidates = at_blocks(requests, num_blocks, step.tell)
            proposals = join_parcels(
                candidate_sets, candidates, num_blocks, step.compare
            )
            neighbour_lists.advance(
                at_blocks(proposals, num_blocks, step.merge, STATE_SCHEMA)
            )


def _count_waves(shape: GraphShape) -> int:
    """Return the waves needed in the worst case: random candidate sets, which overlap least in a block."""
    # Each candidate is shuffled twice: as a request, then as a node with its score threshold.
    candidate_bytes = shape.bare_node.itemsize + 12
    node_fraction = shape.wave_bytes / (shape.blocks * shape.nodes * candidate_bytes)
    if node_fraction >= 1:
        return 1
    return max(ceil(2 * shape.degree / shape.blocks / -log1p(-node_fraction)), 1)


@dataclass(frozen=True)
class _DescentRound:
    """The per-block steps of one iteration, for the candidate sets of the node range ``turn``."""

    shape: GraphShape
    vectors: BlockStore
    waves: int
    lists: BlockStore | None = None
    number: int = 0
    turn: range = range(0)

    @property
    def _list(self) -> np.dtype:
        """The dtype of a neighbour list. ``fresh`` counts the waves for which an entry is still new."""
        shape = self.shape
        return shape.record(
            others=(shape.number, shape.degree),
            scores=(shape.entry, shape.degree),
            fresh=(np.min_scalar_type(self.waves), shape.degree),
        )

    @property
    def _edge(self) -> np.dtype:
        return self.shape.record(other=self.shape.number, fresh=bool)

    @property
    def _circle(self) -> np.dtype:
        size = 2 * self.shape.degree
        return self.shape.record(members=(self.shape.number, size), fresh=(bool, size))

    @property
    def _question(self) -> np.dtype:
        return self.shape.record(asker=np.int32)

    @property
    def _member(self) -> np.dtype:
        """The dtype of a candidate: its vector and its threshold ``bar``, the lowest score in its list."""
        return self.shape.record(
            vector=(self.shape.entry, self.shape.width), bar=self.shape.entry
        )

    @property
    def _proposal(self) -> np.dtype:
        return self.shape.record(other=self.shape.number, score=self.shape.entry)

    def start(self, block: int) -> pa.Table:
        """Initialise unscored lists of distinct neighbours by stratified sampling of the other nodes."""
        shape = self.shape
        nodes = np.arange(block, shape.nodes, shape.blocks)
        strata_bounds = 1 + np.arange(shape.degree + 1) * (shape.nodes - 1) // max(
            shape.degree, 1
        )
        offsets = strata_bounds[:-1] + self._dice(
            nodes[:, None], strata_bounds[:-1]
        ) % np.diff(strata_bounds)
        lists = build_records(
            self._list,
            node=nodes,
            others=(nodes[:, None] + offsets) % shape.nodes,
            scores=-np.inf,
            fresh=self.waves,
        )
        return keep(lists, block, lists["fresh"].size)

    def reverse(self, block: int) -> pa.Table:
        """Send each node in the current wave a sample of its incoming edges."""
        lists = self.lists.get(block, self._list)
        indices = np.nonzero(self._is_on_turn(lists["others"]))
        sources = lists["node"][indices[0]]
        fresh = lists["fresh"][indices] > 0
        edges = build_records(
            self._edge, node=lists["others"][indices], other=sources, fresh=fresh
        )
        return self._to_nodes(self._sample(edges))

    def encircle(self, block: int, sent: pa.Table) -> pa.Table:
        """Emit the candidate sets that this block needs to score."""
        return self._to_nodes(self._fresh_circles(block, sent))

    def ask(self, block: int, sent: pa.Table) -> pa.Table:
        """Emit one vector request per distinct node in the candidate sets to be scored."""
        candidates = np.sort(self._fresh_circles(block, sent)["members"], axis=None)
        distinct_nodes = candidates[run_offsets(candidates)[:-1]]
        return self._to_nodes(
            build_records(self._question, node=distinct_nodes, asker=block)
        )

    def tell(self, block: int, sent: pa.Table) -> pa.Table:
        """Respond with the vector and score threshold of each requested node."""
        nodes = self.vectors.get(block, self.shape.bare_node)
        thresholds = self.lists.get(block, self._list)["scores"][:, -1]
        candidates = build_records(
            self._member, node=nodes["node"], vector=nodes["vector"], bar=thresholds
        )
        requests = unpack_messages(sent, self._question)
        return pack_messages(
            candidates.take(requests["node"] // self.shape.blocks), requests["asker"]
        )

    def compare(self, candidate_messages: pa.Table, sent: pa.Table) -> pa.Table:
        """Score each candidate set pairwise and propose each node's top pairs above its threshold."""
        candidate_sets = unpack_messages(candidate_messages, self._circle)
        candidates = unpack_messages(sent, self._member)
        order = np.argsort(candidates["node"])
        nodes, vectors, thresholds = (
            candidates[field][order] for field in ("node", "vector", "bar")
        )
        batch_size = max(
            1, _BATCH_BYTES // (2 * self.shape.degree * self._member.itemsize)
        )
        proposals = [np.zeros(0, self._proposal)]
        num_buffered = 0
        for start in range(0, len(candidate_sets), batch_size):
            batch = candidate_sets[start : start + batch_size]
            indices = np.searchsorted(nodes, batch["members"])
            proposals.append(
                self._pairs_over_bar(indices, batch["fresh"], vectors, thresholds)
            )
            num_buffered += len(proposals[-1])
            if num_buffered > max(_LOOSE_PROPOSALS, len(proposals[0])):
                proposals = [self._best(np.concatenate(proposals))]
                num_buffered = 0
        best = self._best(np.concatenate(proposals))
        best["node"], best["other"] = nodes[best["node"]], nodes[best["other"]]
        return self._to_nodes(best)

    def merge(self, block: int, sent: pa.Table) -> pa.Table:
        """Merge proposals into each neighbour list, keeping the top ``degree`` entries.

        A new entry stays fresh until every candidate set has been processed once.
        """
        lists = self.lists.get(block, self._list).copy()
        lists["fresh"] -= lists["fresh"] > 0
        proposals = self._best_unlisted(
            unpack_messages(sent, self._proposal), lists["others"]
        )
        offsets = run_offsets(proposals["node"])
        rows = proposals["node"][offsets[:-1]] // self.shape.blocks
        counts = np.diff(offsets)
        proposal_mask = np.arange(counts.max(initial=0)) < counts[:, None]

        def extend_field(
            field: str, values: np.ndarray | int, fill_value: float = 0
        ) -> np.ndarray:
            padded = np.full(proposal_mask.shape, fill_value, lists[field].dtype)
            padded[proposal_mask] = values
            return np.hstack([lists[field][rows], padded])

        scores = extend_field("scores", proposals["score"], -np.inf)
        top_indices = np.argsort(-scores, kind="stable")[:, : self.shape.degree]
        top_indices = top_indices + np.arange(len(rows))[:, None] * scores.shape[1]
        lists["scores"][rows] = scores.take(top_indices)
        lists["others"][rows] = extend_field("others", proposals["other"]).take(
            top_indices
        )
        lists["fresh"][rows] = extend_field("fresh", self.waves).take(top_indices)
        return keep(lists, block, np.count_nonzero(lists["fresh"]))

    def link(self, block: int, sent: pa.Table) -> pa.Table:
        """Build this block of the final graph."""
        nodes = self.vectors.get(block, self.shape.bare_node)
        linked = build_records(
            self.shape.linked_node, node=nodes["node"], vector=nodes["vector"]
        )
        linked["links"] = self._circles(block, sent)["members"]
        return self._to_nodes(linked)

    def _is_on_turn(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes >= self.turn.start) & (nodes < self.turn.stop)

    def _fresh_circles(self, block: int, sent: pa.Table) -> np.ndarray:
        """Return the candidate sets with a fresh member. The rest have already been scored."""
        candidate_sets = self._circles(block, sent)
        return candidate_sets[candidate_sets["fresh"].any(1)]

    def _circles(self, block: int, sent: pa.Table) -> np.ndarray:
        """Build candidate sets, padding the reverse edges with random nodes to link distant clusters."""
        shape = self.shape
        edges = self._sample(unpack_messages(sent, self._edge))
        lists = self.lists.get(block, self._list)
        lists = lists[self._is_on_turn(lists["node"])]
        random_nodes = (
            self._dice(lists["node"][:, None], np.arange(shape.degree)) % shape.nodes
        )
        candidate_sets = build_records(
            self._circle,
            node=lists["node"],
            members=np.hstack([lists["others"], random_nodes]),
        )
        rows = np.searchsorted(lists["node"], edges["node"])
        cols = shape.degree + positions_within_rows(np.diff(run_offsets(edges["node"])))
        candidate_sets["members"][rows, cols] = edges["other"]
        candidate_sets["fresh"][rows, cols] = edges["fresh"]
        candidate_sets["fresh"][:, : shape.degree] = lists["fresh"]
        return candidate_sets

    def _pairs_over_bar(
        self,
        indices: np.ndarray,
        fresh: np.ndarray,
        vectors: np.ndarray,
        thresholds: np.ndarray,
    ) -> np.ndarray:
        """Return the pairs with a fresh member that score above the receiving node's threshold.

        A node with no threshold yet would accept every pair, so it receives only its best match.
        """
        set_size = indices.shape[1]
        set_vectors = vectors[indices]
        cutoffs = thresholds[indices]
        with np.errstate(over="ignore", invalid="ignore"):
            scores = set_vectors @ np.ascontiguousarray(set_vectors.transpose(0, 2, 1))
        if np.isneginf(cutoffs).any():
            scores[indices[:, :, None] == indices[:, None, :]] = -np.inf
            cutoffs = np.where(
                np.isneginf(cutoffs), np.nextafter(scores.max(2), -np.inf), cutoffs
            )
        flat_indices = np.flatnonzero(scores > cutoffs[:, :, None])
        left = flat_indices // set_size
        right = flat_indices // set_size**2 * set_size + flat_indices % set_size
        indices, fresh = indices.ravel(), fresh.ravel()
        is_valid = (fresh[left] | fresh[right]) & (indices[left] != indices[right])
        return build_records(
            self._proposal,
            node=indices[left[is_valid]],
            other=indices[right[is_valid]],
            score=scores.ravel()[flat_indices[is_valid]],
        )

    def _best(self, pairs: np.ndarray) -> np.ndarray:
        return pairs.take(
            top_k_indices(
                pairs["node"], pairs["other"], pairs["score"], self.shape.degree
            )
        )

    def _best_unlisted(
        self, proposals: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        """Return each node's top proposals not yet in its list, ordered by node and descending score."""
        rows = proposals["node"] // self.shape.blocks
        is_new = np.zeros(len(proposals), bool)
        for start in range(0, len(proposals), _LOOKED_UP_AT_ONCE):
            batch = slice(start, start + _LOOKED_UP_AT_ONCE)
            is_new[batch] = (
                neighbours[rows[batch]] != proposals["other"][batch, None]
            ).all(1)
        new_proposals = proposals.compress(is_new)
        return new_proposals.take(
            top_k_indices(
                rows[is_new],
                new_proposals["other"],
                new_proposals["score"],
                self.shape.degree,
            )
        )

    def _sample(self, edges: np.ndarray) -> np.ndarray:
        """Sample at most ``degree`` incoming edges per node, ordered by node."""
        group_ids = np.unique(edges["node"], return_inverse=True)[1]
        priorities = self._dice(edges["node"], edges["other"])
        return edges.take(
            top_k_indices(group_ids, edges["other"], priorities, self.shape.degree)
        )

    def _dice(self, nodes: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Hash nodes and salts to non-negative pseudorandom integers, seeded by the iteration number."""
        node_hashes = splitmix64(
            splitmix64(nodes.astype(np.uint64)) + np.uint64(self.number)
        )
        return (splitmix64(node_hashes + salts.astype(np.uint64)) >> 1).astype(np.int64)

    def _to_nodes(self, records: np.ndarray) -> pa.Table:
        return pack_messages(records, records["node"] % self.shape.blocks)
