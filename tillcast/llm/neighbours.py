"""Approximate nearest neighbour search by inner product, using one small-world graph per shard and a top-k merge.

The index is a DataFrame with one row of flat arrays per shard, so it can be saved as Parquet and reused. Rows are
hash-partitioned into shards by id, which avoids skew from duplicate vectors, and queries are processed in blocks.

Rows with a null id are ignored, as are vectors that are null, empty, all zeros or contain a null or non-finite value.
Only vectors of the same dimension are compared. A duplicate id counts as one candidate, and one query, and keeps its
highest score.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from tillcast.llm.arrays import (
    changes,
    splitmix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    iter_slices,
)
from tillcast.llm.exchange import checkpoint_and_free_shuffles, get_shuffle_partitions
from tillcast.llm.hnsw import Graph
from tillcast.llm.texts import cast_id_to_long
from tillcast.operators.sizing import distribute_groups_evenly
from tillcast.options import validate_int_range

SHARD_ROWS, MIN_SHARDS = 8192, 4
DEGREE = 16
BUILD_BEAM, SEARCH_BEAM = 64, 96
BLOCK_QUERIES = 4096

# Identical vectors share one node, whose ids are ``vec_ids[id_offsets[node]:id_offsets[node + 1]]`` in ascending order.
INDEX = (
    "shard int, dimensions int, degree int, vectors array<double>, neighbours array<int>, "
    "vec_ids array<long>, id_offsets array<long>"
)


def build_index(
    embeddings: DataFrame,
    shard_rows: int = SHARD_ROWS,
    degree: int = DEGREE,
    beam_width: int = BUILD_BEAM,
) -> DataFrame:
    """Index the valid ``vec_id`` and ``embedding`` rows in shards of about ``shard_rows``. Empty input has no shards."""
    validate_int_range("degree", degree, low=2)
    validate_int_range("beam", beam_width)
    num_shards = max(
        MIN_SHARDS,
        ceil(embeddings.count() / validate_int_range("shard_rows", shard_rows)),
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        dimensions = pc.unique(rows["dimensions"])
        return pa.concat_tables(
            _build_shard_index(
                rows.filter(pc.field("dimensions") == n), degree, beam_width
            )
            for n in dimensions
        )

    sharded_df = _filter_valid_embeddings(embeddings).withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")
    )
    return checkpoint_and_free_shuffles(
        distribute_groups_evenly(sharded_df, "shard", num_shards)
        .groupBy("shard")
        .applyInArrow(build_shard, INDEX)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, beam_width: int = SEARCH_BEAM
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have ``vec_id`` and ``embedding`` columns and never match their own id. Scores are exact inner products in
    double precision, with ties broken by the smaller id. A larger ``beam_width`` improves recall. If there are fewer
    than ``k`` candidates, all are returned.
    """

    def search_graph(
        shard: pa.StructScalar, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        graph = Graph(
            vectors, shard["degree"].as_py(), shard["neighbours"].values.to_numpy()
        )
        return graph.search(query_vectors, max(beam_width, k + 1))

    return _search_shards(index, queries, validate_int_range("k", k), search_graph)


def exact_search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the ground truth for :func:`search` by comparing each query with every indexed vector."""

    def search_brute_force(
        shard: pa.StructScalar, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        min_ids = shard["vec_ids"].values.to_numpy()[
            shard["id_offsets"].values.to_numpy()[:-1]
        ]
        id_order = np.argsort(min_ids)
        return id_order[
            np.argsort(-query_vectors @ vectors[id_order].T, axis=1, kind="stable")[
                :, : 2 * k + 1
            ]
        ]

    return _search_shards(
        index, queries, validate_int_range("k", k), search_brute_force
    )


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact_df`` that are also in ``approx_df``, or 1 if there are none."""
    joined_df = exact_df.select("query_id", "vec_id").join(
        approx_df, ["query_id", "vec_id"], "left"
    )
    return joined_df.agg(
        coalesce(try_divide(count("rank"), count("*")), lit(1.0))
    ).first()[0]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return embeddings.filter(is_valid).select(
        cast_id_to_long("vec_id"), "embedding", size("embedding").alias("dimensions")
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _build_shard_index(rows: pa.Table, degree: int, beam_width: int) -> pa.Table:
    """Build the graph for vectors of one dimension, ordering nodes by the hash of their smallest id."""
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    vectors, first_indices, inverse = np.unique(
        _to_matrix(rows), axis=0, return_index=True, return_inverse=True
    )
    order = np.argsort(splitmix64(ids[first_indices]), kind="stable")
    nodes, ids = np.unique([np.argsort(order)[inverse], ids], axis=1)
    arrays = {
        "vectors": vectors[order].ravel(),
        "neighbours": Graph(vectors[order], degree).build(beam_width).slots,
        "vec_ids": ids,
        "id_offsets": counts_to_offsets(np.bincount(nodes)),
    }
    metadata = {
        "shard": rows["shard"][:1],
        "dimensions": rows["dimensions"][:1],
        "degree": np.int32([degree]),
    }
    return pa.table(
        metadata | {name: pa.array([values]) for name, values in arrays.items()}
    )


def _search_shards(
    index: DataFrame, queries: DataFrame, k: int, find_nodes: Callable[..., np.ndarray]
) -> DataFrame:
    """Search every shard with every block of queries and merge the results into each query's top ``k``."""
    valid_queries = _filter_valid_embeddings(queries)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(1, ceil(valid_queries.count() / BLOCK_QUERIES))

    def search_block(graphs: pa.Table, block: pa.Table) -> pa.Table:
        results = [
            pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        ]
        for shard in graphs.to_struct_array() if len(graphs) else ():
            matching = block.filter(
                pc.field("dimensions") == shard["dimensions"]
            ).sort_by("vec_id")
            results += (
                _top_k_in_shard(shard, matching[chunk], k, find_nodes)
                for chunk in iter_slices(len(matching), 256)
            )
        return pa.concat_tables(results)

    graphs = index.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    query_blocks = valid_queries.withColumn(
        "block", pmod(F.hash("vec_id"), lit(num_blocks))
    )
    query_blocks = query_blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    # Set the partition count explicitly, or AQE would coalesce these compute-heavy groups based on their byte size.
    graphs, query_blocks = (
        df.repartition(get_shuffle_partitions(df), "shard", "block").groupBy(
            "shard", "block"
        )
        for df in (graphs, query_blocks)
    )
    candidates_df = graphs.cogroup(query_blocks).applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    deduplicated_df = (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _top_k_in_shard(
    shard: pa.StructScalar, queries: pa.Table, k: int, find_nodes: Callable
) -> pa.Table:
    """Score the candidate nodes in double precision and return each query's top ``k`` ids."""
    vectors, ids, offsets = (
        shard[name].values.to_numpy() for name in ("vectors", "vec_ids", "id_offsets")
    )
    vectors, query_vectors = vectors.reshape(len(offsets) - 1, -1), _to_matrix(queries)
    nodes = find_nodes(shard, vectors, query_vectors)
    # Sum in a fixed order so that identical vectors get the same floating-point score in every shard.
    scores = sum(
        components[nodes] * weights[:, None]
        for components, weights in zip(vectors.T, query_vectors.T)
    )
    id_counts = np.minimum(np.diff(offsets)[nodes], k + 1).ravel()
    query_rows = parent_indices(id_counts) // nodes.shape[1]
    candidate_ids = ids[concat_ranges(offsets[nodes.ravel()], id_counts)]
    scores = np.repeat(scores.ravel(), id_counts)
    query_ids = queries["vec_id"].to_numpy()[query_rows]
    order = np.lexsort((candidate_ids, -scores, query_rows))
    order = order[candidate_ids[order] != query_ids[order]]
    starts, counts = find_runs(changes(query_rows[order]))
    top_k = order[concat_ranges(starts, np.minimum(counts, k))]
    return pa.table(
        {
            "query_id": query_ids[top_k],
            "vec_id": candidate_ids[top_k],
            "score": scores[top_k],
        }
    )
