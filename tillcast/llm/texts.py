"""Helpers for processing texts as NumPy byte arrays within a task, and for fingerprinting their words."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length

from tillcast.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64,
    splitmix64,
    counts_to_offsets,
    concat_ranges,
)
from tillcast.llm.memory import release_unused_memory

# Lookup tables of word bytes: everything except ASCII whitespace, or only letters, digits and non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# Amount of text a task processes at once. This bounds its memory use regardless of the Arrow batch size.
MAX_SLICE_BYTES = 2 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedWords(NamedTuple):
    """The words of a batch of texts. Text ``i`` has the words at indices ``offsets[i]`` up to ``offsets[i + 1]``."""

    fingerprints: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced and null treated as empty."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, with null treated as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def cast_id_to_long(name: str = "doc_id") -> Column:
    """Cast an id column of any integer type to ``long``."""
    return col(name).cast("long").alias(name)


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the offsets of the text boundaries."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_row_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``max_bytes`` of text. A longer text gets its own slice."""
    _, offsets = byte_view(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Release unused worker memory, then split the batches by their ``text`` size using :func:`iter_row_slices`."""
    release_unused_memory()
    return (
        batch[rows]
        for batch in batches
        for rows in iter_row_slices(batch["text"], max_bytes)
    )


def split_words(texts: pa.Array, word_bytes: bytes) -> TokenizedWords:
    """Split each text into maximal runs of ``word_bytes``, with ASCII case-insensitive 64-bit fingerprints."""
    data, offsets = byte_view(texts)
    lowered = data.tobytes().lower()
    in_word = np.frombuffer(lowered.translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    fingerprints = fingerprint(np.frombuffer(lowered, np.uint8), starts, ends - starts)
    return TokenizedWords(fingerprints, starts, ends, np.searchsorted(starts, offsets))


def fingerprint(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data`` in eight-byte chunks. Most words need only the first chunk."""
    chunks = sliding_uint64(data)
    hashes = (
        splitmix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tail_lengths = np.minimum(
        np.repeat(lengths[long_spans], tail_counts) - tail_offsets, 8
    )
    tail_chunks = (
        chunks[np.repeat(starts[long_spans], tail_counts) + tail_offsets]
        & _LOW_BYTE_MASKS[tail_lengths]
    )
    tail_hashes = np.add.reduceat(
        splitmix64(tail_chunks ^ splitmix64(tail_offsets)),
        counts_to_offsets(tail_counts)[:-1],
    )
    hashes[long_spans] = splitmix64(hashes[long_spans] + tail_hashes)
    return hashes
