"""Data exchange between tasks: packed shuffle blocks, broadcast objects and checkpointing with shuffle cleanup."""

import io
import pickle
from collections.abc import Iterable
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tillcast.sources.storage import materialize

# About 16 MB as a hash table, which is cheap compared with shuffling all document text.
MAX_BROADCAST_IDS = 1_000_000


class BlockCodec:
    """Serializes equal-length arrays of the given dtypes into one compressed binary block.

    There are hundreds of suffixes and shingles per document. If each were shuffled as its own row, the per-row overhead
    would exceed the payload, so everything a task sends to one destination is packed into a single block.
    """

    def __init__(self, *dtypes: Any, level: int = 1):
        self.types = [np.dtype(dtype) for dtype in dtypes]
        self.level = level

    def pack(self, *arrays: np.ndarray) -> bytes:
        """Compress the arrays into one block. Each is entropy-coded separately, as their byte distributions differ."""
        block = io.BytesIO()
        columns = [
            np.ascontiguousarray(array, dtype.base).tobytes()
            for array, dtype in zip(arrays, self.types)
        ]
        with zstandard.ZstdCompressor(self.level).stream_writer(
            block, sum(map(len, columns)), closefd=False
        ) as writer:
            for column in columns:
                writer.write(column)
                writer.flush(zstandard.FLUSH_BLOCK)
        return block.getvalue()

    def unpack(self, block: pa.Scalar) -> list[np.ndarray]:
        """Decompress one block into its arrays."""
        data = zstandard.decompress(block.as_buffer())
        item_sizes = [dtype.itemsize for dtype in self.types]
        count = len(data) // sum(item_sizes)
        return [
            np.frombuffer(data, dtype, count, count * sum(item_sizes[:i]))
            for i, dtype in enumerate(self.types)
        ]

    def unpack_all(self, blocks: Iterable[pa.Scalar]) -> list[np.ndarray]:
        """Decompress any number of blocks and concatenate their corresponding arrays."""
        empty = [np.empty(0, dtype) for dtype in self.types]
        return [
            np.concatenate(parts) for parts in zip(empty, *map(self.unpack, blocks))
        ]


class _PickleByValue:
    """Serializes an object and its code with cloudpickle. Unpickling returns the wrapped object."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object from this package to executors without the package. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, then delete its shuffle files without waiting for garbage collection."""
    df_copy = df.select("*")
    checkpointed_df = materialize(df_copy)
    df_copy._jdf.queryExecution().executedPlan().execute().cleanShuffleDependencies(
        True
    )
    return checkpointed_df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``, using a left anti join.

    The ids are counted first and broadcast if there are at most ``MAX_BROADCAST_IDS``, which avoids shuffling the text.
    Above that limit, or if broadcast joins are disabled in the session, a sort-merge join shuffles both sides.
    """
    ids = checkpoint_and_free_shuffles(excluded.select("doc_id").distinct())
    broadcast_enabled = (
        docs.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
        > 0
    )
    ids = (
        broadcast(ids)
        if broadcast_enabled and ids.count() <= MAX_BROADCAST_IDS
        else ids.hint("merge")
    )
    return docs.alias("docs").join(
        ids.alias("ids"), col("docs.doc_id") == col("ids.doc_id"), "left_anti"
    )
