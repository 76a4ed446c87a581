import math
import shutil

import numpy as np
import pyarrow as pa
import pytest

from freightbook.llm import graph_search, nn_descent
from freightbook.llm.neighbours import GraphIndex, build_index
from freightbook.llm.parcels import top_k_indices, unpack_messages
from freightbook.llm.queries import nearest_embeddings
from freightbook.sources.filesystem import Folder
from freightbook.sources.scratch import get_application_folder
from tests.llm.support import embeddings_table, write_embeddings


def reference_neighbours(
    rows: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    """Return each query's exact top-k neighbours by inner product, with inputs cast to float32."""
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], "f4").astype(float)
    expected = []
    for query_id, query in sorted(queries):
        scores = (vectors * np.array(query, "f4")).sum(1)
        nearest = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        expected += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(nearest, 1)
        ]
    return expected


def compute_recall(actual: list, expected: list[tuple]) -> float:
    return len({(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


def random_rows(count: int, dim: int, seed: int, first_id: int = 0) -> list[tuple]:
    vectors = np.random.default_rng(seed).normal(size=(count, dim))
    return list(enumerate(vectors.tolist(), first_id))


def test_top_k_indices_keeps_best_distinct_candidates_per_group():
    groups = np.array([1, 0, 1, 1, 1, 1])
    candidates = np.array([7, 2, 7, 5, 3, 9])
    top_k = top_k_indices(
        groups, candidates, np.array([4.0, -1.0, 4.0, 2.0, 2.0, 1.0]), 2
    )
    assert list(zip(groups[top_k], candidates[top_k])) == [(0, 2), (1, 7), (1, 3)]


def test_query_meets_target_recall_with_hubs_duplicates_and_near_duplicates(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32)) * rng.lognormal(0, 0.2, (3000, 1))
    vectors[::3] = vectors[0]
    vectors[1::7] = vectors[1] + rng.normal(0, 1e-3, vectors[1::7].shape)
    rows = list(enumerate(vectors.tolist(), start=-100))

    actual = sorted(
        nearest_embeddings(spark, write_embeddings(tmp_path, rows)).collect()
    )

    expected = reference_neighbours(rows, [row for row in rows if row[0] % 20 == 0], 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert compute_recall(actual, expected) >= 0.95 and actual[0].recall >= 0.95
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    stored_vectors = vectors.astype("f4").astype(float)
    dot_products = [
        stored_vectors[row.query_id + 100] @ stored_vectors[row.vec_id + 100]
        for row in actual
    ]
    np.testing.assert_allclose([row.score for row in actual], dot_products, rtol=1e-13)


@pytest.fixture(scope="module")
def sparse_index(spark, tmp_path_factory):
    rows, index_dir = random_rows(1500, 8, seed=2), str(
        tmp_path_factory.mktemp("index")
    )
    rows = [
        (vec_id, (vector / np.linalg.norm(vector)).tolist()) for vec_id, vector in rows
    ]
    build_index(
        spark.createDataFrame(embeddings_table(rows)),
        index_dir,
        degree=8,
        settled_share=0.95,
    )
    return rows, index_dir


def test_nn_descent_alone_finds_most_exact_neighbours(spark, sparse_index):
    rows, index_dir = sparse_index
    blocks = spark.read.parquet(f"{index_dir}/graph").toArrow()
    nodes = unpack_messages(blocks, GraphIndex(spark, index_dir).shape.linked_node)
    edges = [
        (node["node"], None, neighbour)
        for node in nodes
        for neighbour in node["links"][:8]
    ]
    assert (
        len(blocks) > 1
        and compute_recall(edges, reference_neighbours(rows, rows, 8)) > 0.9
    )


def test_external_queries_widen_beam_and_split_hot_blocks(
    spark, sparse_index, monkeypatch
):
    monkeypatch.setattr(graph_search, "QUERIES_WITHOUT_LANES", 0)
    monkeypatch.setattr(graph_search, "LANE_BYTES", 100_000)
    (rows, index_dir), queries = sparse_index, random_rows(
        200, 8, seed=3, first_id=5000
    )
    queries_df = spark.createDataFrame(embeddings_table(queries))

    result = GraphIndex(spark, index_dir).search(
        queries_df, k=2, beam=3, target_recall=0.97
    )

    assert result.beam > 3
    assert (
        result.recall
        == compute_recall(result.rows.collect(), reference_neighbours(rows, queries, 2))
        >= 0.97
    )


def total_record_bytes(messages_df) -> int:
    return messages_df.selectExpr("coalesce(sum(length(records)), 0)").first()[0]


def test_nn_descent_shuffles_vectors_in_batches(spark, tmp_path, monkeypatch):
    rows = random_rows(400, 8, seed=4)
    batch_sizes = []
    original_join = nn_descent.join_parcels

    def spy_join(neighbourhoods, members, *args):
        batch_sizes.append(total_record_bytes(members))
        return original_join(neighbourhoods, members, *args)

    monkeypatch.setattr(nn_descent, "SPARE_BYTES", 36_000)
    monkeypatch.setattr(nn_descent, "join_parcels", spy_join)
    scratch = Folder(spark, get_application_folder(spark))
    allowed_names = {*scratch.names(), "freightbook-tasks.zip"}
    index = build_index(
        spark.createDataFrame(embeddings_table(rows)), f"{tmp_path}/index", 8
    )

    full_replication_bytes = index.shape.blocks * len(rows) * (8 * 4 + 8)
    assert max(batch_sizes) < 0.9 * full_replication_bytes
    assert allowed_names.issuperset(scratch.names())
    blocks = spark.read.parquet(f"{tmp_path}/index/graph").toArrow()
    nodes = unpack_messages(blocks, index.shape.linked_node)
    edges = [
        (node["node"], None, neighbour)
        for node in nodes
        for neighbour in node["links"][:8]
    ]
    assert (
        len(nodes) == len(rows)
        and compute_recall(edges, reference_neighbours(rows, rows, 8)) > 0.9
    )


def test_batched_search_matches_unbatched_search(spark, sparse_index, monkeypatch):
    (rows, index_dir), batch_sizes, original_at_blocks = (
        sparse_index,
        [],
        graph_search.at_blocks,
    )
    index = GraphIndex(spark, index_dir)
    queries_df = spark.createDataFrame(embeddings_table(rows[:300]))
    unbatched_rows = index.search(queries_df, k=4, beam=8).rows.collect()

    def spy_at_blocks(messages_df, *args):
        batch_sizes.append(total_record_bytes(messages_df))
        return original_at_blocks(messages_df, *args)

    monkeypatch.setattr(nn_descent, "SPARE_BYTES", 80_000)
    monkeypatch.setattr(graph_search, "at_blocks", spy_at_blocks)
    assert sorted(index.search(queries_df, k=4, beam=8).rows.collect()) == sorted(
        unbatched_rows
    )
    assert max(batch_sizes) < index.shape.wave_bytes < sum(batch_sizes)


def test_searches_index_without_partition_directories(spark, tmp_path):
    rows = random_rows(5, 2, seed=5)
    embeddings_df = spark.createDataFrame(embeddings_table(rows))
    flat_dir = tmp_path / "flat"
    build_index(embeddings_df, f"{tmp_path}/index")
    shutil.copytree(
        tmp_path / "index", flat_dir, ignore=shutil.ignore_patterns("graph")
    )
    spark.read.parquet(f"{tmp_path}/index/graph").write.parquet(f"{flat_dir}/graph")
    actual = GraphIndex(spark, str(flat_dir)).search(embeddings_df, k=2).rows.collect()
    assert compute_recall(actual, reference_neighbours(rows, rows, 2)) == 1


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark, tmp_path):
    valid_rows = [(0, [1, 0]), (7, [1, 0]), (3, [1, 5]), (-20, [-2, 0]), (4, [0, 1e30])]
    valid_rows += [(5, [1, -0.0])]
    invalid_rows = [
        (20, None),
        (40, [0, 0]),
        (60, []),
        (1, [1, None]),
        (2, [math.nan, 1]),
    ]
    invalid_rows += [(80, [math.inf, 0]), (None, [9, 9])]
    rows = [*valid_rows, *invalid_rows, valid_rows[0], (6, [1])]

    result_df = nearest_embeddings(spark, write_embeddings(tmp_path, rows))

    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
        "double",
    ]
    expected = reference_neighbours(
        [*valid_rows, (6, [1, 0])], [valid_rows[0], valid_rows[3]], 20
    )
    assert sorted(row[:4] for row in result_df.collect()) == expected


@pytest.mark.parametrize("ids", [[], [1], [0], [0, 1]], ids=str)
def test_handles_empty_index_no_queries_and_single_vector(spark, tmp_path, ids):
    embeddings_df = spark.createDataFrame(
        embeddings_table([(n, [0.1]) for n in ids], pa.float64())
    )
    result = build_index(embeddings_df, str(tmp_path)).search(
        embeddings_df.filter("vec_id = 0"), k=3
    )
    assert result.rows.collect() == ([(0, 1, 1, 0.1 * 0.1)] if len(ids) == 2 else [])
