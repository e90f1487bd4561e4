"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

A ledger is an append-only directory of numbered commits. Each holds the signed entries of one batch and the running
totals, which are the previous totals plus those entries. An update reverses a document's current entry and adds a new
one, so the old text is never needed again. Entries are periodically compacted into a snapshot, so the cost of reading
the current state does not grow with the commit history. A ledger must have only one writer at a time.
"""

import re
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, octet_length

from tillcast.llm.exchange import broadcast_object, checkpoint_and_free_shuffles
from tillcast.llm.memory import limit_arrow_batch_size
from tillcast.llm.texts import cast_id_to_long, split_batches, sanitized_text
from tillcast.llm.tokenizing import Encoder
from tillcast.options import validate_int_range
from tillcast.schemas import Schema, to_ddl
from tillcast.sources.storage import Location
from tillcast.sources.tables import create_empty_df

ROLLUP_KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")
TOTALS_SCHEMA = dict.fromkeys(ROLLUP_KEYS, "string") | dict.fromkeys(MEASURES, "bigint")
ENTRIES_SCHEMA = {"doc_id": "bigint"} | TOTALS_SCHEMA
SNAPSHOT_INTERVAL = 32


def count_tokens(docs: DataFrame, vocabulary: Path | str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``n_bytes``, ``n_tokens`` and the ``tokenizer`` version for each row.

    The version is the vocabulary file's name plus a digest of its content. Null text is treated as empty, and other
    nulls are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encoder = Encoder(vocabulary)
    broadcast_encoder = broadcast_object(docs.sparkSession, encoder)

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(broadcast_encoder.value.encode(batch["text"])[1])
            )

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    texts = docs.select(cast_id_to_long(), "source", "lang", n_bytes, sanitized_text())
    counts = texts.mapInArrow(
        add_token_counts,
        "doc_id long, source string, lang string, n_bytes long, n_tokens long",
    )
    return counts.withColumn("tokenizer", lit(encoder.version))


class TokenLedger:
    """A token ledger at ``path``, which need not exist yet. A snapshot is written every ``snapshot_every`` commits."""

    def __init__(
        self, spark: SparkSession, path: str, snapshot_every: int = SNAPSHOT_INTERVAL
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.snapshot_every = validate_int_range("snapshot_every", snapshot_every)

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_bytes`` and ``n_tokens`` per source, language and tokenizer, including null keys."""
        return self._read(self._commits()[-1:], "totals", TOTALS_SCHEMA)

    def entries(self) -> DataFrame:
        """Return every signed entry committed so far. The entries sum to the totals."""
        return self._read(self._commits(), "entries", ENTRIES_SCHEMA)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply one batch unless ``batch_id`` was already committed; return whether it was applied.

        ``counts`` holds rows from :func:`count_tokens`, which are upserted by document id and tokenizer. ``deleted``
        lists the ``doc_id`` values to delete for all tokenizers. Deletes are applied before upserts.

        Rows in a batch that share an id are all counted, and are later replaced or deleted together. Rows with a null
        id are counted but can never be changed. Unknown or duplicate ids in ``deleted`` have no effect, nor does an
        empty batch. Commits are atomic for readers, and an interrupted commit can safely be retried.
        """
        if not re.fullmatch(r"[\w-]+", batch_id):
            raise ValueError(
                f"a batch id may hold letters, digits, '_' and '-', not {batch_id!r}"
            )
        commits = self._commits()
        if batch_id in (name.split(".")[1] for name in commits):
            return False
        commit_name = f"{len(commits):012d}.{batch_id}.{uuid4().hex}"
        self._changes(self._standing(commits), counts, deleted).write.parquet(
            self._path(commit_name, "entries")
        )
        deltas = self._read([commit_name], "entries", ENTRIES_SCHEMA).drop("doc_id")
        _sum_nonzero_by_key(
            self.totals().unionByName(deltas), *ROLLUP_KEYS
        ).write.parquet(self._path(commit_name, "totals"))
        (self.location / "commits" / commit_name).write()
        return True

    def _standing(self, commits: list[str]) -> DataFrame:
        """Return entries that sum to each document's current counts: the latest snapshot plus the commits after it.

        A new snapshot is written first if one is due.
        """
        latest_snapshot = (self.location / "snapshots").names()[-1:]
        recent_commits = (
            commits[int(latest_snapshot[0].split(".")[0]) :]
            if latest_snapshot
            else commits
        )
        current_entries = self._read(
            latest_snapshot + recent_commits, "entries", ENTRIES_SCHEMA
        )
        if len(recent_commits) < self.snapshot_every:
            return current_entries
        snapshot_name = f"{len(commits):012d}.{uuid4().hex}"
        _sum_nonzero_by_key(current_entries, "doc_id", *ROLLUP_KEYS).write.parquet(
            self._path(snapshot_name, "entries")
        )
        (self.location / "snapshots" / snapshot_name).write()
        return self._read([snapshot_name], "entries", ENTRIES_SCHEMA)

    def _changes(
        self,
        current_entries: DataFrame,
        counts: DataFrame | None,
        deleted: DataFrame | None,
    ) -> DataFrame:
        """Return the new entries netted against reversals of those they supersede. Unchanged counts cancel out."""
        empty_df = create_empty_df(self.spark, ENTRIES_SCHEMA)
        upserts = (
            empty_df
            if counts is None
            else checkpoint_and_free_shuffles(
                counts.withColumn("n_docs", lit(1)).select(*ENTRIES_SCHEMA)
            )
        )
        deleted_ids = (empty_df if deleted is None else deleted).select(
            cast_id_to_long()
        )
        replaced = current_entries.join(
            upserts, ["doc_id", "tokenizer"], "left_semi"
        ).join(deleted_ids, "doc_id", "left_anti")
        superseded = current_entries.join(
            deleted_ids, "doc_id", "left_semi"
        ).unionByName(replaced)
        reversals = superseded.withColumns(
            {measure: -col(measure) for measure in MEASURES}
        )
        return _sum_nonzero_by_key(
            upserts.unionByName(reversals), "doc_id", *ROLLUP_KEYS
        )

    def _commits(self) -> list[str]:
        return (self.location / "commits").names()

    def _path(self, commit: str, table: str) -> str:
        return f"{self.location}/batches/{commit}/{table}"

    def _read(self, commits: list[str], table: str, schema: Schema) -> DataFrame:
        paths = [self._path(commit, table) for commit in commits]
        return (
            self.spark.read.schema(to_ddl(schema)).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )


def _sum_nonzero_by_key(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures per key, dropping groups whose sums are all zero."""
    sums = entries.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES)
    )
    return sums.filter(greatest(*map(F.abs, MEASURES)) > 0)
