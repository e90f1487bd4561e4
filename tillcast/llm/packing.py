"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

Uses sum-of-squares bin packing (Csirik et al., 2006): given ``N(g)`` open sequences with ``g`` free tokens, each piece
is placed where it minimizes the sum of all ``N(g)**2``. This keeps gaps of every size available for later exact fits.
A sequence with at most 1/256 of its capacity free counts as closed, or the algorithm would balance these tiny gaps too.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillcast.llm.arrays import counts_to_offsets, parent_indices, concat_ranges
from tillcast.llm.exchange import broadcast_object, checkpoint_and_free_shuffles
from tillcast.llm.memory import limit_arrow_batch_size
from tillcast.llm.texts import cast_id_to_long, split_batches, sanitized_text
from tillcast.llm.tokenizing import TOKEN, Encoder
from tillcast.operators.sizing import distribute_groups_evenly
from tillcast.options import validate_int_range

SEQUENCE_TOKENS = 2048
# Target number of pieces per pool. Pools are packed independently, and each leaves a few partially filled sequences.
PIECES_PER_POOL = 100_000


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Path | str,
    eos_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result into pieces only if it exceeds ``capacity``.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Null or empty text yields only the EOS token. Rows with a null or duplicate id are
    kept. Empty input returns an empty DataFrame.
    """
    validate_int_range("capacity", capacity)
    limit_arrow_batch_size(docs.sparkSession)
    encoder = broadcast_object(docs.sparkSession, Encoder(vocabulary))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            token_ids, token_counts = encoder.value.encode(batch["text"])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_id)
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // capacity)
            rows = parent_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[rows] - piece_indices * capacity, capacity
            )
            byte_offsets = (TOKEN.itemsize * counts_to_offsets(lengths)).astype(
                np.int32
            )
            binary_ids = pa.Array.from_buffers(
                pa.binary(),
                len(rows),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
            )
            position_cols = {
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    **position_cols,
                    "ids": binary_ids,
                }
            )

    texts_df = docs.select(cast_id_to_long(), sanitized_text())
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. Pieces are contiguous within a sequence, starting at offset 0.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, and only their keys and lengths are sent to the
    packing tasks. Ties in length are broken by ``doc_id`` and ``piece``, so the result is independent of partitioning.
    Existing ``sequence_id`` and ``offset`` columns are replaced. A length outside 1 to ``capacity`` fails the job.
    """

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in ("doc_id", "piece", "row")),
            ]
        )
        pool = pool.take(_packing_order(pool["length"].to_numpy(), capacity))
        sequences, offsets = pack_sum_of_squares(pool["length"].to_numpy(), capacity)
        sequence_ids = pool["pool"][0].as_py() << 32 | sequences
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    content_df = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("content")
    )
    indexed_df = checkpoint_and_free_shuffles(
        content_df.withColumn("row", monotonically_increasing_id())
    )
    num_pools = max(
        1, ceil(indexed_df.count() / validate_int_range("pool_pieces", pool_pieces))
    )
    pool_id = pmod(
        xxhash64(coalesce("content.doc_id", "row"), "content.piece"), lit(num_pools)
    ).cast("int")
    lengths_df = indexed_df.select(
        pool_id.alias("pool"),
        "row",
        "content.doc_id",
        "content.piece",
        "content.length",
    )
    assignments_df = (
        distribute_groups_evenly(lengths_df, "pool", num_pools)
        .groupBy("pool")
        .applyInArrow(pack_pool, "row long, sequence_id long, offset long")
    )
    return indexed_df.join(assignments_df.hint("shuffle_hash"), "row").select(
        "content.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_pieces` output into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    ).alias("ids")
    piece_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids, *piece_cols)
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in the given order and return the sequence and offset of each. Ties go to the tightest fit."""
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"every length must be from 1 to {capacity}")
    # Change in the sum of squares from adding or removing a sequence at each gap size. Only open sequences count.
    is_open = [capacity // 256 < gap for gap in range(capacity + 1)]
    add_cost = np.array(is_open, float)
    remove_cost = np.append(np.full(capacity, np.inf), 0)
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    sequences = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        remaining = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = remaining + length
        sequence, num_sequences = (
            (num_sequences, num_sequences + 1)
            if gap == capacity
            else (sequences_by_gap[gap].pop(), num_sequences)
        )
        sequences[i], offsets[i] = sequence, capacity - gap
        sequences_by_gap[remaining].append(sequence)
        for changed_gap in (gap, remaining):
            if 0 < changed_gap < capacity:
                count = len(sequences_by_gap[changed_gap])
                add_cost[changed_gap] = is_open[changed_gap] * (2 * count + 1)
                remove_cost[changed_gap] = (
                    is_open[changed_gap] * (1 - 2 * count) if count else np.inf
                )
    return sequences, offsets


def _packing_order(lengths_desc: np.ndarray, capacity: int) -> np.ndarray:
    """Order pieces over a quarter of ``capacity`` first, then the rest in several passes from longest to shortest.

    A single pass over a large pool would produce long runs of the same length and exhaust the gaps that fit it.
    """
    num_long = int((4 * lengths_desc > capacity).sum())
    num_passes = ceil(2 * (len(lengths_desc) - num_long) / capacity)
    return np.concatenate(
        [
            np.arange(num_long),
            *(
                np.arange(num_long + k, len(lengths_desc), num_passes)
                for k in range(num_passes)
            ),
        ]
    )
