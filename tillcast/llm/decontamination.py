"""Detect benchmark contamination in training documents, including reformatted or slightly reworded copies.

Every document window with the same length as an item is a potential match. Windows and items are embedded with the same
CGK random walks and become candidate pairs when an LSH key collides, using enough walks to reach the target recall.
Candidates are then verified by exact edit distance. The benchmark is broadcast, so the documents are never shuffled.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tillcast.llm.arrays import (
    HASH_MULTIPLIER,
    changes,
    parent_indices,
    concat_ranges,
    iter_slices,
)
from tillcast.llm.cgk import (
    MAX_WORDS,
    RandomWalks,
    find_best_alignments,
    to_padded_rows,
    walks_for_recall,
)
from tillcast.llm.exchange import broadcast_object, exclude_documents
from tillcast.llm.memory import limit_arrow_batch_size
from tillcast.llm.texts import (
    ALPHANUMERIC,
    TokenizedWords,
    corpus_bytes,
    cast_id_to_long,
    split_batches,
    split_words,
    sanitized_text,
)
from tillcast.options import validate_int_range

MAX_EDIT_RATIO = 0.2
TARGET_RECALL = 0.99
# Bytes of benchmark text per broadcast index; the index is about 20 times larger. Bigger benchmarks need several scans.
INDEX_BYTES = 4 << 20
_WINDOW_BATCH_SIZE = 256
_MATCH_SCHEMA = "doc_id long, item_id long, edits long, first_word long, n_words long"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = MAX_EDIT_RATIO,
    recall: float = TARGET_RECALL,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the best match's ``edits``, ``first_word`` and ``n_words`` for each ``doc_id`` and leaked ``item_id``.

    Texts are compared as lowercased words, ignoring ASCII punctuation. An item of ``n`` words has leaked if a span of
    the document is within ``floor(edit_share * n)`` word insertions, deletions or substitutions of it. Items longer
    than 64 words are split evenly into passages of at most that length, and a match on any passage counts. Exact copies
    are always found, copies at the edit threshold are found with probability ``recall``, and matches above the
    threshold are never reported.

    Documents and items whose text is null or has no words never match. Documents with a null id are dropped; items
    with a null id are reported with a null ``item_id``. Duplicate rows count once. If either input is empty, so is the
    result.
    """
    if not 0 <= edit_share < 0.5 or not 0 < recall < 1:
        raise ValueError(
            "edit_share must be from 0 to under 0.5, and recall between 0 and 1"
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.filter(col("doc_id").isNotNull()).select(
        cast_id_to_long(), sanitized_text()
    )
    items = benchmark.select(cast_id_to_long("item_id"), sanitized_text()).distinct()
    n_shards = max(
        1, ceil(corpus_bytes(items) / validate_int_range("index_bytes", index_bytes))
    )

    def search_shard(shard_id: int) -> DataFrame:
        shard = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id)
            .toArrow()
            .sort_by("text")
        )
        index = broadcast_object(
            docs.sparkSession, PassageIndex(shard, edit_share, recall)
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                matches
                for batch in split_batches(batches)
                for matches in index.value.search(batch)
            )

        return texts.mapInArrow(search_partition, _MATCH_SCHEMA)

    matches = reduce(DataFrame.unionByName, map(search_shard, range(n_shards)))
    best = matches.groupBy("doc_id", "item_id").agg(
        F.min(struct("edits", "first_word", "n_words")).alias("best")
    )
    return best.select("doc_id", "item_id", "best.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is reported by :func:`find_leaks`, keeping all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, **options))


class PassageIndex:
    """An LSH index of benchmark passages by their sampled CGK keys."""

    def __init__(self, items: pa.Table, edit_share: float, recall: float):
        words = _tokenize_words(items["text"].combine_chunks())
        n_words = np.diff(words.offsets)
        n_passages = -(-n_words // MAX_WORDS)
        item_idx = parent_indices(n_passages)
        passage_idx = concat_ranges(0, n_passages)
        starts, ends = (
            words.offsets[item_idx] + n_words[item_idx] * i // n_passages[item_idx]
            for i in (passage_idx, passage_idx + 1)
        )
        self.item_ids = items["item_id"].combine_chunks().take(item_idx)
        self.passages = to_padded_rows(words.fingerprints, starts, ends)
        self.lengths = ends - starts
        self.allowed = (edit_share * np.arange(MAX_WORDS + 1) + 1e-9).astype(np.int64)

        # Bit n - 1 of a bigram's hash slot is set if a passage of n words contains that bigram.
        self.pair_lengths = np.zeros(
            1 << max(18, (4 * len(words.fingerprints)).bit_length()), np.uint64
        )
        bits = np.repeat(
            np.uint64(1) << (self.lengths - 1).astype(np.uint64), self.lengths - 1
        )
        np.bitwise_or.at(
            self.pair_lengths,
            self._pair_slots(words)[concat_ranges(starts, self.lengths - 1)],
            bits,
        )

        n_walks = (
            walks_for_recall(self.lengths, self.allowed[self.lengths], recall)
            if len(item_idx)
            else 1
        )
        self.walks = RandomWalks(range(n_walks))
        keys = [
            self.walks.keys(self.passages[chunk], self.lengths[chunk])
            for chunk in iter_slices(len(item_idx), _WINDOW_BATCH_SIZE)
        ]
        keys = np.concatenate(keys) if keys else np.empty((0, 1), np.uint64)
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.key_passages = (order // keys.shape[1]).astype(np.int32)

    def search(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the verified matches for a batch of documents."""
        words = _tokenize_words(batch["text"])
        for starts, lengths in self._windows(words):
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            windows = to_padded_rows(
                words.fingerprints,
                starts,
                np.minimum(starts + lengths, words.offsets[rows + 1]),
            )
            window_idx, passage_idx = self._colliding(self.walks.keys(windows, lengths))
            for chunk in iter_slices(len(window_idx), 8 * _WINDOW_BATCH_SIZE):
                yield self._verify(
                    batch["doc_id"],
                    words,
                    rows[window_idx[chunk]],
                    starts[window_idx[chunk]],
                    passage_idx[chunk],
                )

    def _pair_slots(self, words: TokenizedWords) -> np.ndarray:
        bigram_hashes = (
            words.fingerprints[:-1] * HASH_MULTIPLIER + words.fingerprints[1:]
        )
        return (
            bigram_hashes >> np.uint64(65 - len(self.pair_lengths).bit_length())
        ).view(np.int64)

    def _windows(
        self, words: TokenizedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return batches of starts and lengths for the windows that pass the bigram count filter.

        An edit changes at most two of a passage's bigrams. A window that shares too few bigrams with the passages of
        its length therefore cannot pass verification, so pruning it does not reduce recall.
        """
        masks = self.pair_lengths[self._pair_slots(words)]
        hit_positions = np.flatnonzero(masks)
        masks = masks[hit_positions]
        candidates = [np.empty((2, 0), np.int64)]
        for length in np.unique(self.lengths):
            max_edits = self.allowed[length]
            min_bigrams = length - 1 - 2 * max_edits
            if min_bigrams > 0:
                bigram_positions = hit_positions[
                    masks & np.uint64(1 << int(length) - 1) != 0
                ]
                last_hit = bigram_positions[min_bigrams - 1 :]
                first_hit = bigram_positions[: len(last_hit)]
                min_start = np.maximum(
                    np.maximum(
                        last_hit + 2 - length - max_edits, first_hit - 2 * max_edits
                    ),
                    0,
                )
                fits_window = min_start <= first_hit
                starts = np.unique(
                    concat_ranges(
                        min_start[fits_window], (first_hit - min_start + 1)[fits_window]
                    )
                )
            else:
                starts = np.arange(len(words.fingerprints))
            candidates.append(np.stack([starts, np.full(len(starts), length)]))
        starts, lengths = np.hstack(candidates)
        return (
            (starts[chunk], lengths[chunk])
            for chunk in iter_slices(len(starts), _WINDOW_BATCH_SIZE)
        )

    def _colliding(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window, passage) index pairs that share an LSH key."""
        starts, ends = (
            np.searchsorted(self.keys, keys.ravel(), side) for side in ("left", "right")
        )
        window_idx = parent_indices(ends - starts) // keys.shape[1]
        passage_idx = self.key_passages[concat_ranges(starts, ends - starts)]
        return np.divmod(
            np.unique(window_idx * len(self.lengths) + passage_idx), len(self.lengths)
        )

    def _verify(
        self,
        doc_ids: pa.Array,
        words: TokenizedWords,
        rows: np.ndarray,
        starts: np.ndarray,
        passage_idx: np.ndarray,
    ) -> pa.RecordBatch:
        """Align each passage with the region around its window and keep the best match per row and passage."""
        lengths = self.lengths[passage_idx]
        max_edits = self.allowed[lengths]
        lower = np.maximum(starts - max_edits, words.offsets[rows])
        upper = np.minimum(starts + lengths + max_edits, words.offsets[rows + 1])
        regions = to_padded_rows(
            words.fingerprints, lower, upper, (upper - lower).max()
        )
        edits, span_start, span_end = find_best_alignments(
            self.passages[passage_idx], lengths, regions
        )
        first_word = lower + span_start - words.offsets[rows]
        n_words = np.minimum(span_end, upper - lower) - span_start
        order = np.lexsort((n_words, first_word, edits, passage_idx, rows))
        best = order[
            (changes(rows[order]) | changes(passage_idx[order]))
            & (edits <= max_edits)[order]
        ]
        id_cols = {
            "doc_id": doc_ids.take(rows[best]),
            "item_id": self.item_ids.take(passage_idx[best]),
        }
        match_cols = {
            "edits": edits[best].astype(np.int64),
            "first_word": first_word[best],
            "n_words": n_words[best],
        }
        return pa.record_batch(id_cols | match_cols)


def _tokenize_words(texts: pa.Array) -> TokenizedWords:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)
