"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tillcast.llm.exchange import checkpoint_and_free_shuffles


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges from a ``high`` id to a smaller ``low`` id until each ``low`` is its component's minimum id.

    Every other id in a component then appears as ``high`` exactly once. The number of iterations is logarithmic in
    component size. Neighbours are only aggregated to their minimum, so the edges of a high-degree vertex are never
    collected in one task.
    """
    edges = checkpoint_and_free_shuffles(
        edges.select("high", "low").filter(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_and_free_shuffles(_small_star(_large_star(edges)))
    return edges


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to a minimal set with the same connectivity, returned as high and low id arrays."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(ids))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(ids))
    return ids[has_parent], ids[roots[has_parent]]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its ``low`` endpoint."""
    # Checkpointing gives this side its own shuffle, which lets AQE split the skewed partitions of high-degree vertices.
    min_neighbours = checkpoint_and_free_shuffles(
        _min_neighbours(edges)
    ).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum among them."""
    joined = edges.join(_min_neighbours(edges), "high")
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
