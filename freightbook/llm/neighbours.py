"""Approximate nearest neighbour search by inner product, using a graph index with measured recall.

``nn_descent`` builds the graph and ``graph_search`` traverses it. Identical vectors are deduplicated
into one node or query, so duplicates neither fill a neighbour list nor trigger repeated searches.
"""

import json
from dataclasses import asdict, dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightbook.functions.sql import aliased_exprs
from freightbook.llm.graph_search import SCORES, BeamSearch, build_scores_table
from freightbook.llm.nn_descent import GraphShape, run_nn_descent, pack_vectors
from freightbook.llm.parcels import (
    MESSAGE_SCHEMA,
    BlockStore,
    top_k_indices,
    map_blocks,
)
from freightbook.llm.runtime import (
    SHUFFLE_CLEANUP_CONF,
    checkpoint_to_storage,
    prepare_session,
)
from freightbook.llm.vectors import (
    to_matrix,
    resize_embeddings,
    get_numpy_dtype,
    filter_finite_vectors,
    get_max_dimension,
)
from freightbook.operators.joins import left_join_lookup, flag_matching_keys
from freightbook.operators.ordering import with_row_number
from freightbook.session import settings
from freightbook.sources.filesystem import Folder, literal_path
from freightbook.sources.scratch import new_scratch_path, scratch_scope
from freightbook.sources.table import empty_table

DEGREE = 32
CONVERGENCE_THRESHOLD = 0.8
BEAM_WIDTH = 192
TARGET_RECALL = 0.95
RECALL_SAMPLE_SIZE = 256
# Maximum size in bytes of a block's vectors and links.
BLOCK_BYTES = 32 << 20

_NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_HEADER_FILE = "index.json"
_COMPARISON_BATCH_SIZE = 8192


@dataclass(frozen=True)
class SearchResult:
    """The result ``rows``, the ``recall`` measured on a sample, and the final ``beam`` width."""

    rows: DataFrame
    recall: float
    beam: int


class GraphIndex:
    """A graph index written to ``folder`` by ``build_index``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.shape = GraphShape(**json.loads(Folder(spark, folder).read(_HEADER_FILE)))
        self._graph = _open_graph(spark, f"{folder}/graph")
        self._members = spark.read.parquet(literal_path(f"{folder}/members"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int = BEAM_WIDTH,
        target_recall: float = TARGET_RECALL,
        recall_sample: int = RECALL_SAMPLE_SIZE,
    ) -> SearchResult:
        """Find the approximate ``k`` nearest neighbours of each query.

        Queries have a ``vec_id`` and an ``embedding``, are filtered and deduplicated like indexed
        rows, and need not be in the index. Result rows have ``query_id``, a 1-based ``rank``,
        ``vec_id`` and ``score``. The score is the exact inner product in double precision, with ties
        broken by the smaller id. A query never matches its own id, and returns all other rows if
        there are at most k.

        Recall is measured against a brute-force search of at most ``recall_sample`` distinct queries.
        While it is below ``target_recall``, the search resumes for all queries with twice the beam.
        """
        prepare_session(self.spark)
        shape, beam = self.shape, max(beam, k + 1)
        vectors, query_ids = _assign_node_ids(
            resize_embeddings(_filter_valid_vectors(queries), shape.width), "query"
        )
        if not shape.nodes or vectors.isEmpty():
            return SearchResult(empty_table(self.spark, _NEIGHBOUR_SCHEMA), 1.0, beam)
        node_lookup = self._members.groupBy("vec_id").agg(
            *aliased_exprs(node="min(node)")
        )
        vectors = checkpoint_to_storage(
            vectors.join(node_lookup, "vec_id", "left"), "queries"
        )
        # Extra seeds are needed only if a query's own neighbour list is shorter than k or missing.
        needs_seeds = k > shape.degree or not vectors.filter("node IS NULL").isEmpty()
        beam_search = BeamSearch(
            self._graph, shape, vectors, beam, seeds=k + 1 if needs_seeds else 1
        )

        node_ids = checkpoint_to_storage(
            _top_n_per_group(self._members, "node", "vec_id", k + 1).drop("rank"),
            "node-ids",
        )
        sample = checkpoint_to_storage(
            vectors.orderBy(F.hash("query")).limit(recall_sample), "sample"
        )
        ground_truth = checkpoint_to_storage(
            _rank_neighbours(self._brute_force(sample, k + 1), sample, node_ids, k),
            "truth",
        )
        while True:
            neighbours = checkpoint_to_storage(
                _rank_neighbours(beam_search.finish(k + 1), query_ids, node_ids, k),
                "neighbours",
            )
            hits = flag_matching_keys(
                ground_truth,
                neighbours.select("query_id", "vec_id").distinct(),
                "is_found",
            )
            recall = hits.selectExpr("coalesce(avg(int(is_found)), 1D)").first()[0]
            if recall >= target_recall or beam >= shape.nodes:
                return SearchResult(neighbours, recall, beam)
            beam *= 2
            beam_search.widen(beam)

    def _brute_force(self, sample: DataFrame, k: int) -> DataFrame:
        """Return each sampled query's exact top ``k`` nodes as ``SCORES``, scanning the blocks once."""
        node_dtype = self.shape.linked_node
        queries = sample.select("query", "embedding").toArrow()
        graph = self._graph
        matrix = to_matrix(queries["embedding"], self.shape.width)
        broadcast_queries = self.spark.sparkContext.broadcast(
            (queries["query"].to_numpy(), matrix)
        )

        def score_batch(nodes: np.ndarray) -> pa.Table:
            query_ids, vectors = broadcast_queries.value
            scores = vectors @ nodes["vector"].astype(np.float64).T
            kth = max(len(nodes) - k, 0)
            rows, cols = np.nonzero(scores >= np.partition(scores, kth)[:, [kth]])
            top_indices = top_k_indices(rows, cols, scores[rows, cols], k)
            rows, cols = rows[top_indices], cols[top_indices]
            return build_scores_table(
                query_ids[rows], nodes["node"][cols], scores[rows, cols]
            )

        def score_block(block: int) -> pa.Table:
            nodes = graph.get(block, node_dtype)
            batches = np.array_split(nodes, ceil(len(nodes) / _COMPARISON_BATCH_SIZE))
            return pa.concat_tables(map(score_batch, batches))

        block_scores = map_blocks(self.spark, self.shape.blocks, score_block, SCORES)
        return _top_n_per_group(block_scores, "query", "score DESC, node", k).drop(
            "rank"
        )


def build_index(
    df: DataFrame,
    folder: str,
    degree: int = DEGREE,
    settled_share: float = CONVERGENCE_THRESHOLD,
) -> GraphIndex:
    """Build a graph of every row's ``degree`` nearest neighbours and write it to a new folder.

    Rows are dropped if their ``vec_id`` or ``embedding`` is null, or the vector is zero or contains a
    null or non-finite entry. Short vectors are zero-padded, and other columns are ignored. Rows are
    deduplicated on id and vector, so different vectors with the same id are all indexed. An empty
    index returns no results. Tasks read the folder and scratch storage through ``pyarrow.fs``.
    """
    spark = df.sparkSession
    prepare_session(spark)
    with scratch_scope(spark), settings(spark, SHUFFLE_CLEANUP_CONF):
        vector_store, graph = BlockStore(
            new_scratch_path(spark, "vectors")
        ), empty_table(spark, MESSAGE_SCHEMA)
        shape = _store_nodes(
            _filter_valid_vectors(df), degree, vector_store, f"{folder}/members"
        )
        if shape.nodes:
            graph = run_nn_descent(spark, vector_store, shape, settled_share)
        graph.write.parquet(f"{folder}/graph", partitionBy="block")
    Folder(spark, folder).create(_HEADER_FILE, json.dumps(asdict(shape)))
    return GraphIndex(spark, folder)


def _store_nodes(
    df: DataFrame, degree: int, vector_store: BlockStore, members_folder: str
) -> GraphShape:
    """Write the distinct vectors by block and the id-to-node mapping, removing intermediate copies."""
    spark = df.sparkSession
    width = get_max_dimension(df)
    with scratch_scope(spark):
        vectors, members = _assign_node_ids(resize_embeddings(df, width), "node")
        num_nodes = vectors.count()
        num_cores = spark.sparkContext.defaultParallelism
        shape = GraphShape(
            num_nodes,
            width,
            get_numpy_dtype(vectors),
            min(degree, max(num_nodes - 1, 0)),
            0,
        )
        members.write.parquet(members_folder)
        if num_nodes:
            blocks_per_core = ceil(
                num_nodes * shape.linked_node.itemsize / BLOCK_BYTES / num_cores
            )
            shape = replace(shape, blocks=min(blocks_per_core * num_cores, num_nodes))
            vector_store.put(pack_vectors(vectors, shape))
    return shape


def _open_graph(spark: SparkSession, folder: str) -> BlockStore:
    """Open a stored graph, making a scratch copy partitioned by block if it is unpartitioned."""
    if not any(name.endswith(".parquet") for name in Folder(spark, folder).names()):
        return BlockStore(Folder(spark, folder).uri().removeprefix("file://"))
    partitioned_store = BlockStore(new_scratch_path(spark, "graph"))
    partitioned_store.put(
        spark.read.schema(MESSAGE_SCHEMA).parquet(literal_path(folder))
    )
    return partitioned_store


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_nonzero = "exists(embedding, entry -> entry != 0)"
    return filter_finite_vectors(df).filter(f"vec_id IS NOT NULL AND {is_nonzero}")


def _assign_node_ids(df: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors, numbered by smallest ``vec_id``, and the id-to-number mapping."""
    distinct_vectors = df.groupBy("embedding").agg(*aliased_exprs(vec_id="min(vec_id)"))
    vectors = with_row_number(
        distinct_vectors, ["vec_id", "embedding"], id_col, first=0
    )
    return (
        vectors,
        left_join_lookup(df, vectors.drop("vec_id"), ["embedding"])
        .drop("embedding")
        .distinct(),
    )


def _rank_neighbours(
    scores: DataFrame, query_ids: DataFrame, node_ids: DataFrame, k: int
) -> DataFrame:
    """Expand per-vector node scores into the top ``k`` rows per query id, excluding self-matches."""
    ranked = _top_n_per_group(
        scores.join(node_ids, "node"), "query", "score DESC, vec_id", k + 1
    )
    nearest_expr = "sort_array(collect_list(struct(rank, vec_id, score)))"
    neighbour_lists = ranked.groupBy("query").agg(*aliased_exprs(nearest=nearest_expr))
    exclude_self_expr = f"slice(filter(nearest, row -> row.vec_id != query_id), 1, {k})"
    return (
        left_join_lookup(
            query_ids.selectExpr("query", "vec_id AS query_id"),
            neighbour_lists,
            ["query"],
        )
        .selectExpr("query_id", f"posexplode({exclude_self_expr}) AS (place, row)")
        .selectExpr("query_id", "place + 1 AS rank", "row.vec_id", "row.score")
    )


def _top_n_per_group(
    df: DataFrame, partition_by: str, order_by: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` rows with their ``rank``. Spark applies the limit before shuffling."""
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return df.select("*", *aliased_exprs(rank=rank_expr)).filter(f"rank <= {n}")
