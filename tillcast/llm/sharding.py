"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets a score from a hash of the document id and its own id, scaled by its subtree's weight,
and the highest score wins (CRUSH straw buckets, Weil et al., 2006). Each score is independent of the other children,
so when weights change, rows move only into subtrees that gained weight or out of subtrees that lost it.
"""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat_ws,
    element_at,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from tillcast.llm.exchange import get_shuffle_partitions
from tillcast.options import validate_int_range

SHARDS_PER_RACK, RACKS_PER_REGION = 4, 3
# Target number of rows in a run, the hash range of a shard that a single task assigns slots to.
ROWS_PER_RUN = 50_000


class Shard(NamedTuple):
    """A leaf of the shard tree. It receives rows in proportion to its weight; a weight of 0 drains it."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int,
    shards_per_rack: int = SHARDS_PER_RACK,
    racks_per_region: int = RACKS_PER_REGION,
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region also moves rows to
    the other shards in that region, but never between the other regions.
    """
    racks = (
        shard // shards_per_rack
        for shard in range(validate_int_range("shards", num_shards))
    )
    return [
        Shard(rack // racks_per_region, rack, shard) for shard, rack in enumerate(racks)
    ]


def with_shard_location(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns derived from ``doc_id``, without a shuffle.

    Rows with the same id are co-located, as are rows with a null id. Existing columns with these names are replaced.
    """
    if (
        len({leaf.shard for leaf in tree}) < len(tree)
        or not tree
        or min(leaf.weight for leaf in tree) < 0
    ):
        raise ValueError(
            "a tree needs shards with distinct numbers and no negative weight"
        )
    if not (leaves := [leaf for leaf in tree if leaf.weight]):
        raise ValueError("a tree needs a shard with some weight")
    for depth, level in enumerate(Shard._fields[:3]):
        docs = docs.withColumn(level, _select_child(leaves, depth))
    return docs


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], rows_per_run: int = ROWS_PER_RUN
) -> DataFrame:
    """Apply :func:`with_shard_location` and add ``slot``, each row's position in its shard.

    Slots are consecutive from 0, in a deterministic pseudo-random order. Each shard is split into runs by id hash
    range. Runs are counted and then numbered independently, so no task processes a whole shard. Rows with a duplicate
    or null id get distinct slots in an unspecified order. Empty input returns an empty DataFrame.
    """
    located_df = with_shard_location(docs.drop("slot"), tree)
    num_runs = max(
        get_shuffle_partitions(docs),
        ceil(docs.count() / len(tree) / validate_int_range("run_rows", rows_per_run)),
    )
    sort_key = xxhash64("doc_id")
    run_id = shiftright(sort_key, 64 - num_runs.bit_length())
    keyed_df = located_df.select(
        "shard", run_id.alias("run"), sort_key.alias("turn"), struct("*").alias("row")
    )
    run_offset = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - col(
        "count"
    )
    offsets_df = (
        keyed_df.groupBy("shard", "run")
        .count()
        .select("shard", "run", run_offset.alias("first_slot"))
    )
    index_in_run = (
        row_number().over(Window.partitionBy("shard", "run").orderBy("turn")) - 1
    )
    return keyed_df.join(offsets_df, ["shard", "run"]).select(
        "row.*", (col("first_slot") + index_in_run).alias("slot")
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new Parquet directory, each shard as files of consecutive slots."""
    sort_cols = [*Shard._fields[:3], "slot"]
    assigned_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy(*sort_cols[:3]).parquet(path)


def _select_child(leaves: Sequence[Shard], depth: int) -> Column:
    """Return the id of the highest-scoring child of the parent selected at the previous levels."""
    weights: dict[tuple, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    for leaf in leaves:
        weights[leaf[:depth]][leaf[depth]] += leaf.weight
    parent_paths = ["/".join(map(str, parent)) for parent in weights]
    parent_index = array_position(
        lit(parent_paths), concat_ws("/", *Shard._fields[:depth])
    ).cast("int")
    child_ids = element_at(
        lit([list(children) for children in weights.values()]), parent_index
    )
    child_weights = element_at(
        lit([list(children.values()) for children in weights.values()]), parent_index
    )

    def score_child(child_id: Column, weight: Column) -> Column:
        hash_value = xxhash64(col("doc_id").cast("long"), lit(depth), child_id)
        uniform = (shiftrightunsigned(hash_value, 12) + 0.5) / 2**52
        return struct((log(uniform) / weight).alias("draw"), child_id.alias("name"))

    return array_max(zip_with(child_ids, child_weights, score_child))["name"]
