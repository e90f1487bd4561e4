"""Exact substring deduplication across documents, using a distributed suffix array.

Suffixes are range-partitioned by prefix using sampled splitters, and each bucket is sorted with multikey quicksort so
that equal substrings are adjacent. To handle skew, a splitter may fall inside a run of equal prefixes, which spreads a
passage found in a third of all documents over many buckets. Windows that a single bucket cannot resolve are compared
across bucket boundaries in a second pass.
"""

from collections.abc import Iterator
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from tillcast.llm.arrays import changes, iter_group_indices, iter_slices
from tillcast.llm.exchange import BlockCodec, checkpoint_and_free_shuffles
from tillcast.llm.memory import limit_arrow_batch_size
from tillcast.llm.suffix_sort import (
    RecordSpans,
    SuffixRecordLayout,
    iter_anchored_suffixes,
    as_byte_strings,
    find_repeats,
)
from tillcast.llm.texts import byte_view, corpus_bytes, cast_id_to_long, text_bytes
from tillcast.operators.sizing import distribute_groups_evenly
from tillcast.options import validate_int_range

MIN_REPEAT_BYTES = 50
BUCKET_BYTES = 3 << 20
# Caps the broadcast splitters at 40 MB by default. Past the cap, buckets get larger; their count never affects results.
MAX_BUCKETS = 1 << 20
SAMPLES_PER_BUCKET = 64
_KEYS_PER_TASK = 1 << 18
_SEND_BYTES, _DOUBTS_AT_ONCE = 32 << 20, 1 << 15
# Rows that share a doc_id are distinguished by a hash of their text.
_ORIGIN_DTYPE = np.dtype([("doc_id", "<i8"), ("variant", "<i4")])


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte spans and the ``kept`` bytes for each row of ``docs``.

    A byte is removed if it is covered by a substring of ``min_bytes`` bytes that also occurs in a document with a
    smaller ``doc_id``. Substrings are matched against the original input and never cross documents. Spans are maximal,
    sorted and half-open. ``bucket_bytes`` is the target amount of text per bucket and does not affect the result.

    Null text is treated as empty. Repeats within one text, or among rows with the same id, are kept. Rows with a null
    id are left unchanged and never cause removals from other rows. Empty input gives empty output.
    """
    with_spans, spans_col = _with_repeat_spans(
        docs.select("doc_id", "text"), min_bytes, bucket_bytes
    )
    deduplicated = with_spans.select(
        "doc_id",
        text_bytes(),
        _remove_spans(spans_col, whole_characters=False).alias("cut"),
    )
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    return deduplicated.select(
        "doc_id", n_bytes, "cut.removed", coalesce("cut.kept", "text").alias("kept")
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return all rows and columns of ``docs``, with the spans from :func:`find_repeated_spans` removed from ``text``.

    A character is removed only if all of its bytes are, so the result is valid UTF-8. Null text stays null.
    """
    with_spans, spans_col = _with_repeat_spans(docs, min_bytes, bucket_bytes)
    kept_text = _remove_spans(spans_col, whole_characters=True)["kept"].cast("string")
    return with_spans.withColumn("text", coalesce(kept_text, "text")).drop(spans_col)


def _with_repeat_spans(
    docs: DataFrame, min_bytes: int, bucket_bytes: int
) -> tuple[DataFrame, str]:
    """Add a column of repeated spans (``start << 32 | end``, null if none); return the DataFrame and column name."""
    limit_arrow_batch_size(docs.sparkSession)
    layout = SuffixRecordLayout(validate_int_range("min_bytes", min_bytes, high=10_000))
    texts = docs.filter(col("doc_id").isNotNull()).select(
        cast_id_to_long(), F.hash("text").alias("variant"), text_bytes()
    )
    splitters = _sample_splitters(
        texts, layout, validate_int_range("bucket_bytes", bucket_bytes)
    )
    repeats = _resolve_boundary_windows(
        checkpoint_and_free_shuffles(_find_repeats_in_buckets(texts, splitters, layout))
    )
    doc_id_col, variant_col, spans_col = (
        f"{name}_{uuid4().hex}" for name in ("doc_id", "variant", "marks")
    )
    spans_by_row = (
        repeats.groupBy("doc_id", "variant")
        .agg(flatten(collect_list("marks")))
        .toDF(doc_id_col, variant_col, spans_col)
    )
    join_condition = (col("doc_id") == col(doc_id_col)) & (
        F.hash("text") == col(variant_col)
    )
    return (
        docs.join(spans_by_row.hint("merge"), join_condition, "left").drop(
            doc_id_col, variant_col
        ),
        spans_col,
    )


def _sample_splitters(
    texts: DataFrame, layout: SuffixRecordLayout, bucket_bytes: int
) -> np.ndarray:
    """Sample sorted range keys that partition the windows into buckets of roughly equal size."""
    total_bytes = corpus_bytes(texts)
    n_buckets = min(
        MAX_BUCKETS,
        max(
            ceil(total_bytes / bucket_bytes),
            texts.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    stride = max(1, total_bytes // (n_buckets * SAMPLES_PER_BUCKET))
    first = pmod(xxhash64("doc_id"), lit(stride))
    last = octet_length("text").cast("long") - layout.length
    positions = texts.select(
        "*",
        explode(when(first <= last, sequence(first, last, lit(stride)))).alias("at"),
    )
    window = substring("text", (col("at") + 1).cast("int"), lit(layout.length))
    windows = positions.select(
        xxhash64("doc_id", "at").alias("origin"), window.alias("text")
    )

    def compute_range_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for records, rows, anchors in iter_anchored_suffixes(
                *byte_view(batch["text"]), layout
            ):
                keys = layout.range_keys(
                    records, batch["origin"].to_numpy()[rows], anchors
                )
                yield pa.record_batch({"key": pa.array(keys.tolist(), pa.binary())})

    sorted_keys = checkpoint_and_free_shuffles(
        windows.mapInArrow(compute_range_keys, "key binary")
    ).orderBy("key")
    # Keys are numbered per partition, so coalesce first: small partitions would have too few keys to yield a splitter.
    n_partitions = ceil(n_buckets * SAMPLES_PER_BUCKET / _KEYS_PER_TASK)
    numbered_keys = sorted_keys.coalesce(n_partitions).withColumn(
        "number", monotonically_increasing_id()
    )
    splitter_keys = numbered_keys.filter(
        col("number") % SAMPLES_PER_BUCKET == SAMPLES_PER_BUCKET // 2
    ).select("key")
    return np.unique(
        np.array(splitter_keys.toArrow()["key"].to_pylist(), layout.key_type)
    )


def _find_repeats_in_buckets(
    texts: DataFrame, splitters: np.ndarray, layout: SuffixRecordLayout
) -> DataFrame:
    """Return the repeated spans in each bucket, plus unresolved boundary spans with their bytes in ``window``."""
    codec = BlockCodec((np.uint8, layout.width), _ORIGIN_DTYPE, np.int32, level=3)
    broadcast_splitters = texts.sparkSession.sparkContext.broadcast(splitters)

    def pack_by_bucket(buffer: list[tuple]) -> pa.RecordBatch:
        records, origins, positions = map(np.concatenate, zip(*buffer))
        buffer.clear()
        records, source_indices, buckets = _route_to_buckets(
            records, origins["doc_id"], positions, broadcast_splitters.value, layout
        )
        origins, positions = origins[source_indices], positions[source_indices]
        blocks = {
            bucket: codec.pack(records[rows], origins[rows], positions[rows])
            for bucket, rows in iter_group_indices(buckets)
        }
        return pa.record_batch(
            {
                "bucket": pa.array(list(blocks), pa.int32()),
                "block": list(blocks.values()),
            }
        )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(pack_by_bucket, _iter_suffix_batches(batches, layout))

    def find_bucket_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        records, origins, positions = codec.unpack_all(table["block"])
        bucket_id = table["bucket"][0].as_py()
        stems = as_byte_strings(layout.stems(records))
        on_boundary = np.isin(
            stems,
            broadcast_splitters.value[max(0, bucket_id - 1) : bucket_id + 1].astype(
                stems.dtype
            ),
        )
        repeats, unresolved = find_repeats(
            records, origins["doc_id"], on_boundary, layout
        )
        resolved_batch = _group_spans_by_origin(repeats, origins, positions)
        yield resolved_batch.append_column(
            "window", pa.nulls(len(resolved_batch), pa.binary())
        )
        for chunk in iter_slices(len(unresolved.records), _DOUBTS_AT_ONCE):
            spans = RecordSpans(*(values[chunk] for values in unresolved))
            windows = sliding_window_view(records, layout.length, axis=1)[
                spans.records, layout.reach + spans.starts
            ]
            unresolved_batch = _build_span_batch(
                origins[spans.records],
                _encode_spans(spans, positions),
                np.arange(len(windows)),
            )
            yield unresolved_batch.append_column(
                "window", pa.array(map(bytes, windows), pa.binary())
            )

    partitioned = distribute_groups_evenly(
        texts.mapInArrow(partition_suffixes, "bucket int, block binary"),
        "bucket",
        len(splitters) + 1,
    )
    return partitioned.groupBy("bucket").applyInArrow(
        find_bucket_repeats,
        "doc_id long, variant int, marks array<long>, window binary",
    )


def _route_to_buckets(
    records: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    splitters: np.ndarray,
    layout: SuffixRecordLayout,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the records to shuffle, the input index each one came from, and its bucket.

    Records whose prefix spans a splitter are split in two and routed by their longer stems. This spreads a common
    phrase that occurs in many different contexts across buckets without leaving its windows unresolved.
    """
    prefixes = as_byte_strings(layout.leads(records))
    buckets, last_buckets = (
        np.searchsorted(splitters.astype(prefixes.dtype), prefixes, side)
        for side in ("left", "right")
    )
    unsplit = np.flatnonzero(buckets == last_buckets)
    to_split = np.flatnonzero(buckets < last_buckets)
    halves, source_indices = layout.halve(records[to_split])
    source_indices = to_split[source_indices]
    half_buckets = np.searchsorted(
        splitters,
        layout.range_keys(halves, doc_ids[source_indices], positions[source_indices]),
    )
    routed = records[np.append(unsplit, source_indices)]
    routed[len(unsplit) :] = halves
    return (
        routed,
        np.append(unsplit, source_indices),
        np.append(buckets[unsplit], half_buckets),
    )


def _encode_spans(spans: RecordSpans, positions: np.ndarray) -> np.ndarray:
    return (positions[spans.records] + spans.starts) << 32 | (
        positions[spans.records] + spans.ends
    )


def _group_spans_by_origin(
    spans: RecordSpans, origins: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    """Group spans into one row per text. A text's records are contiguous, so sorting by record index is enough."""
    order = np.argsort(spans.records)
    span_origins = origins[spans.records[order]]
    return _build_span_batch(
        span_origins,
        _encode_spans(spans, positions)[order],
        np.flatnonzero(changes(span_origins)),
    )


def _build_span_batch(
    origins: np.ndarray, encoded_spans: np.ndarray, group_starts: np.ndarray
) -> pa.RecordBatch:
    span_lists = pa.ListArray.from_arrays(
        np.append(group_starts, len(encoded_spans)), encoded_spans
    )
    return pa.record_batch(
        {name: origins[name][group_starts] for name in _ORIGIN_DTYPE.names}
        | {"marks": span_lists}
    )


def _iter_suffix_batches(
    batches: Iterator[pa.RecordBatch], layout: SuffixRecordLayout
) -> Iterator[list[tuple]]:
    """Yield a task's suffix records with their origins and positions, in batches small enough to fit in memory."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        origins = np.empty(len(batch), _ORIGIN_DTYPE)
        origins["doc_id"], origins["variant"] = batch["doc_id"], batch["variant"]
        for records, rows, positions in iter_anchored_suffixes(
            *byte_view(batch["text"]), layout
        ):
            buffer.append((records, origins[rows], positions))
            buffered_bytes += records.nbytes
            if buffered_bytes >= _SEND_BYTES:
                yield buffer
                buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield buffer


def _resolve_boundary_windows(bucket_results: DataFrame) -> DataFrame:
    """Resolve boundary windows across buckets. Each bucket emits only a window's first document, so groups are small."""
    unresolved = bucket_results.filter(col("window").isNotNull())
    first_docs = unresolved.groupBy("window").agg(F.min("doc_id").alias("first_doc_id"))
    duplicates = unresolved.join(first_docs, "window").filter(
        col("doc_id") > col("first_doc_id")
    )
    columns = ["doc_id", "variant", "marks"]
    return (
        bucket_results.filter(col("window").isNull())
        .select(columns)
        .unionByName(duplicates.select(columns))
    )


def _remove_spans(spans_col: str, whole_characters: bool) -> Column:
    """Return a struct of the ``removed`` spans and the ``kept`` bytes.

    Texts without spans are not sent to Python, and their ``kept`` is null.
    """
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    result_type = pa.struct([("removed", pa.list_(span_type)), ("kept", pa.binary())])

    def remove_from_text(text: bytes, encoded_spans: np.ndarray) -> tuple:
        spans = _merge(encoded_spans)
        if whole_characters:
            spans = list(_shrink_to_char_boundaries(text, spans))
        gaps = zip(
            [0, *(end for _, end in spans)], [*(start for start, _ in spans), len(text)]
        )
        return spans, b"".join(text[start:end] for start, end in gaps)

    @arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists)
        return pa.array(
            [
                remove_from_text(text, spans.values.to_numpy()) if text else ([], None)
                for text, spans in rows
            ],
            result_type,
        )

    return remove_spans_udf(
        when(col(spans_col).isNotNull(), col("text").cast("binary")), spans_col
    )


def _merge(encoded_spans: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into maximal ``(start, end)`` intervals."""
    encoded_spans = np.sort(encoded_spans)
    starts = encoded_spans >> 32
    ends = np.maximum.accumulate(encoded_spans & 0xFFFFFFFF)
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            [int(starts[0]), *starts[1:][has_gap].tolist()],
            [*ends[:-1][has_gap].tolist(), int(ends[-1])],
        )
    )


def _shrink_to_char_boundaries(
    text: bytes, spans: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    def is_continuation_byte(position: int) -> bool:
        return position < len(text) and text[position] & 0xC0 == 0x80

    for start, end in spans:
        while start < end and is_continuation_byte(start):
            start += 1
        while start < end and is_continuation_byte(end):
            end -= 1
        if start < end:
            yield start, end
