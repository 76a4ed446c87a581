"""Connected components: groups of nodes that are transitively linked by shared keys.

The graph is contracted iteratively. Each task merges the nodes connected by its local edges into
one randomly chosen root. Roots assigned to the same node by different tasks form the next, smaller
graph. Each iteration removes a constant fraction of the nodes on average, so the iteration count
grows with the logarithm of a component's size rather than with its diameter (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020).

No task needs all edges of a node or component, so skewed ones are split like any other data.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from freightbook.functions.sql import aliased_exprs
from freightbook.operators.joins import left_join_lookup
from freightbook.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_IN_MEMORY = 1_000_000


def build_edges_by_key(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return edges ``a``, ``b`` that connect the ``node`` values sharing the same ``keys``.

    Each node is linked to its key's smallest node, so n nodes give n - 1 edges, not all pairs.
    """
    hubs = (
        nodes.groupBy(*keys)
        .agg(*aliased_exprs(hub="min(node)", last_node="max(node)"))
        .filter("hub != last_node")
    )
    return (
        left_join_lookup(nodes, hubs, keys)
        .filter("node != hub")
        .selectExpr("node AS a", "hub AS b")
    )


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the edges ``a``, ``b``.

    Each component is labeled with an arbitrary one of its nodes.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    contract = partial(_contract_chunks, limit=edges_in_memory)
    label_history = []
    while not label_history or not edges.isEmpty():
        node_roots = _partition_edges_by_node(
            edges, seed=len(label_history)
        ).mapInArrow(contract, f"node {node_type}, root {node_type}")
        node_roots = materialize(node_roots, "component-roots")
        label_history.append(
            node_roots.groupBy("node").agg(*aliased_exprs(component="min(root)"))
        )
        edges = build_edges_by_key(
            node_roots.selectExpr("root AS node", "node AS claimed"), ["claimed"]
        )

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        merged = left_join_lookup(
            previous_labels, labels.toDF("component", "merged_into"), ["component"]
        )
        labels = merged.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return materialize(labels, "components") if label_history else labels


def _partition_edges_by_node(edges: DataFrame, seed: int) -> DataFrame:
    """Symmetrize the edges, partition them by source node and add a random rank per endpoint."""
    return (
        edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        .distinct()
        .hint("rebalance", "a")
        .sortWithinPartitions("a")
        .selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS a_rank", f"xxhash64({seed}, b) AS b_rank"
        )
    )


def _contract_chunks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= limit:
            yield _contract_edges(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _contract_edges(pa.Table.from_batches(chunk))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node reachable through these edges, using union-find."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[node_indices] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    left, right = np.split(np.argsort(rank_order)[node_indices], 2)

    parent = np.arange(len(nodes))
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return pa.record_batch({"node": nodes, "root": nodes.take(parent)})
