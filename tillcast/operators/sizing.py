"""Size-based selection of join strategies and partition counts."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

# Per shuffle partition: the number of hash slots used to count keys, and the number of salt buckets that would fill it.
# An average slot is a quarter of a salt bucket, so replicated lookup rows add at most about 25% to a bucket.
SLOTS_PER_PARTITION, PIECES_PER_PARTITION = 32, 8
TASKS_PER_CORE, SCATTERED_TASKS_PER_CORE = 32, 12
# Target input bytes per task, and the partition count limit. A store day takes about 5 bytes in Parquet and 10 in a
# shuffle, but hundreds during a window sort. Once the limit is reached, partitions grow and may spill.
PART_BYTES, MAX_PARTS = 4 << 20, 20_000
# Rows per partition for typical files. Sorted or repetitive files fit many times more rows in the same bytes.
PART_ROWS = 800_000
SCATTERED_TASKS_PER_PART = 4


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_partitions(rows: DataFrame) -> int:
    """Estimate the partition count of the underlying files and materialized tables without triggering a job.

    Plan leaves are sized individually because Spark estimates a join's size as the product of its sides.
    """
    num_partitions = 0
    for leaf in _get_plan_leaves(rows):
        if leaf.nodeName() == "LogicalRDD":
            num_partitions += leaf.rdd().getNumPartitions()
        elif leaf.nodeName() == "LogicalRelation":
            size_bytes = int(leaf.stats().sizeInBytes())
            num_partitions += (
                size_bytes / PART_BYTES
                if size_bytes < _get_sql_conf(rows).defaultSizeInBytes()
                else 0
            )
    return min(ceil(num_partitions), MAX_PARTS)


def count_input_rows(rows: DataFrame) -> int:
    """Count the rows in the underlying Parquet tables. Counts come from file metadata, so no columns are read."""
    spark = rows.sparkSession
    relations = (
        leaf.relation()
        for leaf in _get_plan_leaves(rows)
        if leaf.nodeName() == "LogicalRelation"
    )
    scans = (
        spark._jsparkSession.baseRelationToDataFrame(relation)
        for relation in relations
        if str(relation) == "parquet"
    )
    return sum(DataFrame(scan, spark).count() for scan in scans)


def estimate_num_tasks(source: DataFrame) -> int | None:
    """Return the input partition count rounded up to a multiple of the cores, or None if small or of unknown size.

    Partitions are capped by rows as well as bytes, since task memory scales with row count regardless of compression.
    """
    num_partitions = max(
        estimate_input_partitions(source),
        min(ceil(count_input_rows(source) / PART_ROWS), MAX_PARTS),
    )
    cores = source.sparkSession.sparkContext.defaultParallelism
    return cores * ceil(num_partitions / cores) if num_partitions > 1 else None


def partition(rows: DataFrame, num_partitions: int | None, *keys: str) -> DataFrame:
    """Repartition by key into ``num_partitions``, or let adaptive query execution (AQE) choose the count if unset."""
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def get_broadcast_threshold(rows: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return _get_sql_conf(rows).autoBroadcastJoinThreshold()


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within :func:`get_broadcast_threshold`."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    num_salts: int | None = None,
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with one row per key.

    The lookup is broadcast only if it is within the session's ``spark.sql.autoBroadcastJoinThreshold``. Otherwise hot
    keys are salted with a hash of ``salt_cols``, which is deterministic across task retries. Salting also gives each
    side a dedicated shuffle, which lets AQE split any partitions that are still skewed.

    Detecting hot keys requires a scan of the key columns. Set ``num_salts`` to skip it and use that many salt buckets
    for every key.
    """
    if can_broadcast(lookup):
        joined = facts.join(broadcast(lookup), list(keys), how)
    else:
        salt_buckets = (
            lit(num_salts) if num_salts else salt_buckets_per_key(facts, keys)
        )
        salted_facts = facts.withColumn(
            "salt", pmod(xxhash64(*salt_cols), salt_buckets).cast("int")
        )
        replicated_lookup = lookup.withColumn(
            "salt", explode(sequence(lit(0), salt_buckets - 1))
        )
        joined = salted_facts.join(replicated_lookup, [*keys, "salt"], how).drop("salt")
    return joined.select(*dict.fromkeys(facts.columns + joined.columns))


def salt_buckets_per_key(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets for each row's key: proportional to row count for hot keys, otherwise one.

    Keys are counted per hash slot, so shuffle and collect sizes scale with the partition count, not the data volume.
    """
    num_partitions = _get_sql_conf(facts).numShufflePartitions()
    cast_keys = (col(key).try_cast(facts.schema[key].dataType) for key in keys)
    slot = pmod(xxhash64(*cast_keys), lit(num_partitions * SLOTS_PER_PARTITION)).cast(
        "int"
    )
    slot_counts = dict(facts.groupBy(slot).count().collect())
    rows_per_bucket = max(
        1, sum(slot_counts.values()) / (num_partitions * PIECES_PER_PARTITION)
    )
    hot_slot_entries = ", ".join(
        f"{slot_id}, {ceil(count / rows_per_bucket)}"
        for slot_id, count in sorted(slot_counts.items())
        if count > rows_per_bucket
    )
    return coalesce(
        try_element_at(expr(f"map({hot_slot_entries})").cast("map<int, int>"), slot),
        lit(1),
    )


def repartition_if_small(rows: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """Repartition to parallelize expensive per-row work when ``source`` is too small to yield one split per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(source)
        < cores * _get_sql_conf(rows).filesMaxPartitionBytes()
    ):
        return rows.repartition(cores, *keys)
    return rows


def repartition_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition materialized rows by key before work that is expensive for their size, such as exploding histories.

    The partition count is explicit because AQE would otherwise coalesce partitions by size and leave cores idle.
    """
    return rows.repartition(
        max(
            rows.rdd.getNumPartitions(),
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def distribute_groups_evenly(rows: DataFrame, group: str, n_groups: int) -> DataFrame:
    """Assign expensive groups, numbered from 0, to partitions round-robin. Hashing would distribute them unevenly."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    max_partitions = max(
        cores * TASKS_PER_CORE, _get_sql_conf(rows).numShufflePartitions()
    )
    return rows.repartitionById(min(n_groups, max_partitions), group)


def get_hash_partition_count(rows: DataFrame) -> int:
    """Return a partition count that scales with the input and far exceeds the cores, so expensive groups rarely collide."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        cores * SCATTERED_TASKS_PER_CORE,
        estimate_input_partitions(rows) * SCATTERED_TASKS_PER_PART,
    )


def hash_partition_groups(rows: DataFrame, group: str) -> DataFrame:
    """Hash-partition expensive groups using the larger of :func:`get_hash_partition_count` and the shuffle partition count."""
    return rows.repartition(
        max(get_hash_partition_count(rows), _get_sql_conf(rows).numShufflePartitions()),
        group,
    )


def partition_into_batches(rows: DataFrame, group: str) -> DataFrame:
    """Add a ``batch`` column by hashing the group key, and place each batch in its own partition."""
    num_batches = get_hash_partition_count(rows)
    batched = rows.withColumn(
        "batch", pmod(xxhash64(group), lit(num_batches)).cast("int")
    )
    return batched.repartitionById(
        max(num_batches, _get_sql_conf(rows).numShufflePartitions()), "batch"
    )


def _get_plan_leaves(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
