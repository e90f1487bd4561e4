"""Build a compressed set of word shingles per document for use in a similarity join.

A shingle unique to one document adds to the set size but not to any intersection, so it is only counted. Shingles that
occur in exactly the same documents are interchangeable, so they are stored as one *run*: a fingerprint of those
documents and a length. This reduces a near duplicate of a long text to a few numbers while preserving every overlap.

Finding the runs takes two shuffles. Each batch of documents (``load``) deduplicates its shingles and sends each to the
partition (``part``) that counts it. That partition returns the runs of the shared shingles, which are then mapped back
to the batch's documents.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from tillcast.llm.arrays import (
    HASH_MULTIPLIER,
    changes,
    iter_group_indices,
    splitmix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from tillcast.llm.exchange import BlockCodec, get_shuffle_partitions
from tillcast.llm.memory import limit_arrow_batch_size
from tillcast.llm.texts import (
    NOT_SPACE,
    corpus_bytes,
    cast_id_to_long,
    split_batches,
    split_words,
    text_bytes,
)
from tillcast.operators.sizing import distribute_groups_evenly

# Bytes of input text per batch and per counting partition.
LOAD_BYTES, PART_BYTES = 4 << 20, 8 << 20

# A posting list is the set of documents in one batch that contain a shingle. Its id is the sum of their hashes.
_SHINGLE_CODEC = BlockCodec(
    np.uint64, np.uint64, np.int32
)  # shingle, posting list id, posting list size
_RUN_CODEC = BlockCodec(
    np.uint64, np.uint64, np.int64
)  # posting list id, run id, document frequency
_MEMBER_CODEC = BlockCodec(np.uint64, np.int32)  # posting list id, row index
_ROW_CODEC = BlockCodec(np.int64, np.int64)  # doc_id, set size
_MESSAGE_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "load": pa.int64(),
        "block": pa.binary(),
        "members": pa.binary(),
        "rows": pa.binary(),
    }
)
_MESSAGE_DDL = "part int, load long, block binary, members binary, rows binary"
_SET_DDL = "doc_id long, n_shingles long, runs array<long>, lengths array<long>, ahead array<long>"


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``runs`` (rarest first), ``lengths`` and ``ahead`` for each row with an id.

    ``ahead[i]`` is the number of shingles from run ``i`` onwards. It covers only the *probes* used for prefix
    filtering: the leading runs with enough shingles remaining to be the first run shared with a similar set. A row
    without probes also has an empty ``runs`` list.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_df = docs.filter(col("doc_id").isNotNull())
    num_partitions = max(
        ceil(corpus_bytes(valid_df) / PART_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    # Sort so that a retried task produces the same batches.
    texts_df = valid_df.select(
        cast_id_to_long(), xxhash64("doc_id", "text").alias("row_hash"), text_bytes()
    )
    texts_df = texts_df.sortWithinPartitions("doc_id", "row_hash").withColumn(
        "number", monotonically_increasing_id()
    )

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _partition_shingles(batch, shingle_size, num_partitions)
            for batch in split_batches(batches, LOAD_BYTES)
        )

    def assemble_batch(messages: pa.Table) -> pa.Table:
        return _assemble_sets(messages, threshold)

    shingles_df = distribute_groups_evenly(
        texts_df.mapInArrow(emit_shingles, _MESSAGE_DDL), "part", num_partitions
    )
    runs_df = shingles_df.groupBy("part").applyInArrow(
        _assign_shingle_runs, _MESSAGE_DDL
    )
    return (
        runs_df.repartition(get_shuffle_partitions(docs), "load")
        .groupBy("load")
        .applyInArrow(assemble_batch, _SET_DDL)
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle hash, row) pairs. A text with too few words is padded to one shingle."""
    words = split_words(texts, NOT_SPACE)
    n_words = np.diff(words.offsets)
    text_starts = words.offsets[:-1] + np.arange(len(texts)) * shingle_size
    padded = np.zeros(words.offsets[-1] + len(texts) * shingle_size, np.uint64)
    padded[concat_ranges(text_starts, n_words)] = words.fingerprints
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * HASH_MULTIPLIER
            + padded[shift : shift + len(rolling_hashes)]
        )
    counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    shingles = rolling_hashes[concat_ranges(text_starts, counts)]
    rows = parent_indices(counts)
    order = np.argsort(shingles)
    shingles = shingles[order]
    pairs = np.sort(np.cumsum(changes(shingles)) << 32 | rows[order])
    is_distinct = changes(pairs)
    return shingles[is_distinct], pairs[is_distinct] & 0xFFFFFFFF


def _partition_shingles(
    batch: pa.RecordBatch, shingle_size: int, num_partitions: int
) -> pa.RecordBatch:
    """Build one shingle message per partition, plus a pass-through message with the batch's rows and posting lists."""
    shingles, rows = _hash_shingles(batch["text"], shingle_size)
    starts, sizes = find_runs(changes(shingles))
    posting_ids = np.add.reduceat(
        splitmix64(batch["row_hash"].to_numpy())[rows], starts
    )
    order = np.argsort(posting_ids)
    starts, sizes, posting_ids = starts[order], sizes[order], posting_ids[order]
    shingles, batch_id, is_first = (
        shingles[starts],
        batch["number"][0].as_py(),
        changes(posting_ids),
    )
    metadata_message = {
        "part": batch["row_hash"][0].as_py() % num_partitions,
        "load": batch_id,
        "members": _MEMBER_CODEC.pack(
            np.repeat(posting_ids[is_first], sizes[is_first]),
            rows[concat_ranges(starts[is_first], sizes[is_first])],
        ),
        "rows": _ROW_CODEC.pack(
            batch["doc_id"].to_numpy(), np.bincount(rows, minlength=len(batch))
        ),
    }
    shingle_messages = [
        {
            "part": partition,
            "load": batch_id,
            "block": _SHINGLE_CODEC.pack(
                shingles[indices], posting_ids[indices], sizes[indices]
            ),
        }
        for partition, indices in iter_group_indices(
            (shingles >> np.uint64(32)) % np.uint64(num_partitions)
        )
    ]
    return pa.RecordBatch.from_pylist(
        [metadata_message, *shingle_messages], _MESSAGE_SCHEMA
    )


def _assign_shingle_runs(messages: pa.Table) -> pa.Table:
    """Return the run id and document frequency of each batch's shared shingles, passing metadata messages through."""
    shingle_messages, metadata_messages = (
        messages.filter(predicate(messages["block"]))
        for predicate in (pc.is_valid, pc.is_null)
    )
    responses = metadata_messages.to_pylist()
    if unpacked := [
        _SHINGLE_CODEC.unpack(block) for block in shingle_messages["block"]
    ]:
        shingles, posting_ids, sizes = map(np.concatenate, zip(*unpacked))
        order = np.argsort(shingles)
        starts, counts = find_runs(changes(shingles[order]))
        run_ids = np.add.reduceat(posting_ids[order], starts)
        doc_freqs = np.add.reduceat(sizes[order], starts, dtype=np.int64)
        shingle_indices = np.empty(len(order), np.int64)
        shingle_indices[order] = parent_indices(counts)
        offsets = counts_to_offsets([len(arrays[0]) for arrays in unpacked])
        for batch_id, start, end in zip(
            shingle_messages["load"].to_pylist(), offsets, offsets[1:]
        ):
            shared = start + np.flatnonzero(doc_freqs[shingle_indices[start:end]] > 1)
            if len(shared):
                block = _RUN_CODEC.pack(
                    posting_ids[shared],
                    run_ids[shingle_indices[shared]],
                    doc_freqs[shingle_indices[shared]],
                )
                responses.append({"load": batch_id, "block": block})
    return pa.Table.from_pylist(responses, _MESSAGE_SCHEMA)


def _assemble_sets(messages: pa.Table, threshold: Fraction) -> pa.Table:
    """Build the shingle set of each row in one batch."""
    doc_ids, set_sizes = _ROW_CODEC.unpack_all(messages["rows"].drop_null())
    member_posting_ids, member_rows = _MEMBER_CODEC.unpack_all(
        messages["members"].drop_null()
    )
    posting_ids, run_ids, doc_freqs = _RUN_CODEC.unpack_all(
        messages["block"].drop_null()
    )
    run_ids, first_indices, lengths = np.unique(
        run_ids, return_index=True, return_counts=True
    )
    frequency_order = np.argsort(doc_freqs[first_indices], kind="stable")
    starts, ends = (
        np.searchsorted(
            member_posting_ids, posting_ids[first_indices[frequency_order]], side
        )
        for side in ("left", "right")
    )
    rows, run_indices = member_rows[concat_ranges(starts, ends - starts)], np.repeat(
        frequency_order, ends - starts
    )
    order = stable_argsort(rows)
    rows, run_indices = rows[order], run_indices[order]

    offsets = counts_to_offsets(lengths[run_indices])
    suffix_sizes = offsets[np.searchsorted(rows, rows, "right")] - offsets[:-1]
    is_probe = (
        suffix_sizes * threshold.denominator >= set_sizes[rows] * threshold.numerator
    )
    row_has_probe = np.isin(rows, rows[is_probe])

    def collect_by_row(values: np.ndarray, mask: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(rows[mask], minlength=len(set_sizes))),
            values[mask],
        )

    run_cols = {
        "runs": collect_by_row(run_ids.view(np.int64)[run_indices], row_has_probe),
        "lengths": collect_by_row(lengths[run_indices], row_has_probe),
    }
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": set_sizes,
            **run_cols,
            "ahead": collect_by_row(suffix_sizes, is_probe),
        }
    )
