"""Plain Parquet tables that support appends and upserts and stay consistent if a job fails mid-write.

Concurrent writers to the same table are not supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, lit

from tillcast.functions.calendar import year_month
from tillcast.schemas import Schema, to_ddl
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.storage import Location
from tillcast.sources.tables import create_empty_df

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Commit marker file, ignored by Spark's readers. Once a write completes, it holds the last batch ID in its directory.
MARKER, BUILDING = "_COMPLETE", "building"
# Compact automatically at this many pending batches to keep reads cheap.
COMPACT_AFTER = 16


class MergeOnReadTable:
    """A table stored as base files under ``name`` and numbered change batches under ``<name>_changes``.

    An update writes only the changed rows. Reads apply pending batches to the affected partitions with
    ``merge_fn(base, changes)``, and compaction persists the merged result to the base files.
    """

    def __init__(
        self,
        folder: OutputFolder,
        name: str,
        schema: Schema,
        merge_fn: MergeFunction,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = folder.spark
        self.location = Location(folder.spark, folder.path(name))
        self.changes = Location(folder.spark, folder.path(f"{name}_changes"))
        self.staged = self.changes / "staged"
        self.schema = schema
        self.combine = merge_fn
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)

    def exists(self) -> bool:
        """Return whether the table has been committed. A partially written table is treated as missing."""
        return self._folded_through() is not None

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if the table does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        base = self._scan(self.location)
        pending_ids = self.waiting_batches()
        if not pending_ids:
            return base
        partition_filter, merged = self._merge(
            base, self._scan(*map(self._batch, pending_ids))
        )
        return base.filter(~partition_filter).unionByName(merged)

    def create(
        self, rows: DataFrame, batch_id: int = -1, prepartitioned: bool = False
    ) -> None:
        """Create or overwrite the table with a snapshot as of ``batch_id``.

        Set ``prepartitioned`` to skip the shuffle when each task already holds only a few of the table's partitions.
        """
        # Deleting the old files is not atomic, so invalidate the commit marker before the overwrite starts.
        (self.location / MARKER).write(BUILDING)
        self._reset_changes()
        self._write(
            rows.withColumn("version", lit(batch_id).cast("long")),
            "static",
            prepartitioned,
        )
        (self.location / MARKER).write(str(batch_id))

    def append(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Append a change batch. ``batch_id`` defaults to the next ID; replays with an explicit ID are idempotent."""
        committed_ids = (
            [self._folded_through(), *self.waiting_batches()] if self.exists() else []
        )
        batch_id = max(committed_ids, default=-1) + 1 if batch_id is None else batch_id
        changes = changes.withColumn("version", lit(batch_id).cast("long")).select(
            *self.schema
        )
        if not committed_ids:
            self.create(self.combine(self.read(), changes), batch_id)
        elif batch_id > max(committed_ids):
            changes.hint("rebalance").write.mode("overwrite").parquet(
                str(self._batch(batch_id))
            )
            (self._batch(batch_id) / MARKER).write(str(batch_id))
        if len(committed_ids) >= COMPACT_AFTER or self.staged.exists():
            self.compact()

    def compact(self) -> None:
        """Merge pending batches into the affected base partitions and clear the change log.

        Spark deletes a partition's old files before the new ones are in place, so the merged rows are staged first.
        An interrupted swap is recovered from the staged copy before the table is used again.
        """
        if pending_ids := self.waiting_batches():
            _, merged = self._merge(
                self._scan(self.location), self._scan(*map(self._batch, pending_ids))
            )
            merged.select(*self.schema).write.mode("overwrite").parquet(
                str(self.staged)
            )
            (self.staged / MARKER).write(str(pending_ids[-1]))
            self._swap_in_staged()
        self._reset_changes()

    def waiting_batches(self) -> list[int]:
        """Return the sorted IDs of committed batches that have not been compacted yet."""
        base_id = self._folded_through()
        markers = (
            (self.changes / name / MARKER).read()
            for name in self.changes.names()
            if name.startswith("batch-")
        )
        return (
            []
            if base_id is None
            else sorted(
                int(marker) for marker in markers if marker and int(marker) > base_id
            )
        )

    def touched_by(self, changes: DataFrame) -> Column:
        """Build a filter for the partitions affected by ``changes``. Only distinct partition values are collected."""
        if not self.partition_by:
            return lit(True)
        partition_key = concat_ws("/", *self.partition_by)
        return partition_key.isin(
            [value for (value,) in changes.select(partition_key).distinct().collect()]
        )

    def _merge(self, base: DataFrame, changes: DataFrame) -> tuple[Column, DataFrame]:
        """Return a filter for the affected partitions, and the merged rows of those partitions."""
        partition_filter = self.touched_by(changes)
        return partition_filter, self.combine(base.filter(partition_filter), changes)

    def _folded_through(self) -> int | None:
        self._swap_in_staged()
        marker = (self.location / MARKER).read()
        return None if marker in ("", BUILDING) else int(marker)

    def _swap_in_staged(self) -> None:
        staged_marker = (self.staged / MARKER).read()
        if staged_marker and (self.location / MARKER).read() not in (
            staged_marker,
            BUILDING,
        ):
            self._write(self._scan(self.staged), "dynamic")
            (self.location / MARKER).write(staged_marker)

    def _reset_changes(self) -> None:
        if self.changes.exists():
            create_empty_df(self.spark, self.schema).write.mode("overwrite").parquet(
                str(self.changes)
            )

    def _batch(self, batch_id: int) -> Location:
        return self.changes / f"batch-{batch_id}"

    def _scan(self, *locations: Location) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(*map(str, locations))
            .select(*self.schema)
        )

    def _write(
        self, rows: DataFrame, overwrite_mode: str, prepartitioned: bool = False
    ) -> None:
        rows = rows.select(*self.schema)
        # Rebalance so that small partitions produce a single file and large ones are split across tasks.
        balanced = (
            rows if prepartitioned else rows.hint("rebalance", *self.partition_by)
        )
        writer = balanced.sortWithinPartitions(
            *self.partition_by, *self.sort_by
        ).write.partitionBy(*self.partition_by)
        writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(str(self.location))


def get_monthly_table(
    folder: OutputFolder,
    name: str,
    schema: Schema,
    merge_fn: MergeFunction,
    sort_by: Sequence[str] = (),
) -> MergeOnReadTable:
    """Return a table partitioned by month. Apply :func:`with_month` to rows before writing them."""
    return MergeOnReadTable(
        folder, name, {**schema, "year_month": "int"}, merge_fn, ["year_month"], sort_by
    )


def with_month(rows: DataFrame, date: str = "date") -> DataFrame:
    """Add the ``year_month`` partition column used by :func:`get_monthly_table`."""
    return rows.withColumn("year_month", year_month(date))


def get_upsert_table(
    folder: OutputFolder, name: str, schema: Schema, key: str, content: str
) -> MergeOnReadTable:
    """Return a table where a batch replaces all rows for its keys. A row with null ``content`` is a tombstone."""

    def upsert(base: DataFrame, changes: DataFrame) -> DataFrame:
        is_latest = col("version") == F.max("version").over(Window.partitionBy(key))
        latest = changes.withColumn("latest", is_latest).filter(
            col("latest") & isnotnull(content)
        )
        changed_keys = changes.select(col(key).alias("changed"))
        return base.join(
            changed_keys, col(key).eqNullSafe(col("changed")), "left_anti"
        ).union(latest.drop("latest"))

    return MergeOnReadTable(
        folder, name, {**schema, "version": "bigint"}, upsert, sort_by=[key]
    )


class BatchTable:
    """An append-only table partitioned by micro-batch, so a replayed batch overwrites its previous attempt."""

    def __init__(self, folder: OutputFolder, name: str, schema: Schema):
        self.spark = folder.spark
        self.location = Location(folder.spark, folder.path(name))
        self.schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write or overwrite the partition for ``batch_id``."""
        rows.select(*self.schema).write.mode("overwrite").parquet(
            f"{self.location}/batch_id={batch_id}"
        )

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before_batch``."""
        if not self.location.exists():
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(
            to_ddl({**self.schema, "batch_id": "bigint"})
        ).parquet(str(self.location))
        if before_batch is not None:
            df = df.filter(col("batch_id") < before_batch)
        return df.select(*self.schema)
