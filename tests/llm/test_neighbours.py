import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import read_table_rows, table, sorted_rows
from tillcast.llm import neighbours
from tillcast.llm.hnsw import Graph
from tillcast.llm.neighbours import (
    BUILD_BEAM,
    DEGREE,
    SEARCH_BEAM,
    build_index,
    exact_search,
    compute_recall,
    search,
)
from tillcast.llm.queries import nearest_neighbours


def make_embeddings_df(spark, rows):
    vectors = table(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}, rows
    )
    return vectors.selectExpr(
        "*", "'x' AS shard", "'x' AS score", "'x' AS block", "'x' AS dimensions"
    )


def brute_force_knn(rows, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float64)
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[ids == query_id], axis=1)[:, -1]
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if ids[idx] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("kind", ["sphere", "uneven lengths", "tight clusters"])
def test_full_shard_meets_target_recall(kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(neighbours.SHARD_ROWS, 64))
    if kind == "tight clusters":
        vectors[::3] = (
            vectors[rng.integers(8, size=len(vectors[::3]))] + 0.05 * vectors[::3]
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "uneven lengths":
        vectors *= rng.lognormal(sigma=0.5, size=(len(vectors), 1))
    approx = (
        Graph(vectors, DEGREE)
        .build(BUILD_BEAM)
        .search(vectors[-300:], SEARCH_BEAM)[:, :20]
    )
    exact = np.argsort(-vectors[-300:] @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                np.isin(exact_ids, approx_ids)
                for exact_ids, approx_ids in zip(exact, approx)
            ]
        )
        >= 0.9
    )


def test_batched_search_of_saved_index_handles_many_duplicate_vectors(
    spark, out, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    vectors = np.random.default_rng(1).normal(size=(3000, 24)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    build_index(make_embeddings_df(spark, rows), shard_rows=600).write.parquet(out)
    index = spark.read.parquet(out)
    queries = make_embeddings_df(spark, rows[::20])
    exact = exact_search(index, queries, 10)
    assert index.selectExpr("sum(size(vec_ids))").first()[0] == len(rows)
    assert sorted_rows(exact) == sorted_rows(
        brute_force_knn(rows, range(0, len(rows), 20), 10)
    )
    assert compute_recall(search(index, queries, 10), exact) >= 0.99


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
    ]
    rows = [
        (1, [1, 0]),
        (2, [2, 1]),
        (2, [2, 1]),
        (3, [2, -1]),
        (4, [-3e38, 0]),
        (5, [1, 1, 1]),
        (None, [9, 9]),
    ]
    vectors = make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    actual = search(
        build_index(vectors), vectors.filter("vec_id NOT IN (3, 4)"), 20
    ).drop("score")
    assert sorted_rows(actual) == [
        (1, 1, 2),
        (1, 2, 3),
        (1, 3, 4),
        (2, 1, 3),
        (2, 2, 1),
        (2, 3, 4),
    ]


def test_handles_empty_input(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    for vectors, queries in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search(build_index(vectors), queries, 3).count() == 0


def test_report_has_exact_scores_and_high_recall(spark, medium_dir):
    rows = read_table_rows(medium_dir, "embeddings", "vec_id", "embedding")
    exact = {
        (q, v, score)
        for q, _, v, score in brute_force_knn(
            rows, [i for i, _ in rows if i % 20 == 0], 20
        )
    }
    actual = set(sorted_rows(nearest_neighbours(spark, medium_dir).drop("rank")))
    assert len(actual) == len(exact) and len(actual & exact) >= 0.99 * len(exact)
