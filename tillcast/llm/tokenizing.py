"""Tokenization with a ``tokenizers`` vocabulary file, cached so each distinct word is encoded about once per worker."""

import hashlib
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillcast.llm.arrays import counts_to_offsets, concat_ranges, iter_slices
from tillcast.llm.texts import byte_view, fingerprint

TOKEN = np.dtype("<u4")
# Per-worker cache capacity, about 90 MB in total.
CACHED_WORDS, CACHED_IDS = 1 << 22, 12 << 20

# Uncached words are encoded in batches, each followed by this separator; the output is then split on its token id.
_SEPARATOR, _WORDS_AT_ONCE = " ~", 256
# Bytes that can start a whitespace character in UTF-8.
_MAY_OPEN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_SPLIT_PROBE = "It's one of the 12 345 tests.\nNew York,  a\n\n\nb \n c\t d ... ! 's \xe9 \xa0 e \N{COMBINING TILDE} z "

# The concatenated token ids of a batch of texts, and the token count of each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Resolve a vocabulary file on the submitting machine. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return (
        Path(name)
        if Path(name).is_absolute()
        else Path(folder or os.environ["TOKENIZER_DIR"], name)
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Most tokenizers never merge across the whitespace before a word, so a text's ids are the concatenated ids of its
    words. If a tokenizer fails a probe for this, the encoder falls back to whole texts. Broadcast the encoder so that
    executors need no copy of the file and each worker keeps its word cache between tasks.
    """

    def __init__(self, path: Path | str):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.version = f"{Path(path).stem}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Return the concatenated token ids of all texts, and the token count of each text."""
        return (
            self._encode_by_word(texts)
            if self._splits_at_words
            else self._encode_each(texts.to_pylist())
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache(np.min_scalar_type(max(self._tokenizer.get_vocab().values())))

    @cached_property
    def _separator(self) -> np.ndarray:
        return self._ids(_SEPARATOR)

    @cached_property
    def _splits_at_words(self) -> bool:
        if len(self._separator) != 1:
            return False
        return np.array_equal(
            self._encode_by_word(pa.array([_SPLIT_PROBE]))[0], self._ids(_SPLIT_PROBE)
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN,
        )

    def _encode_each(self, texts: list[str]) -> EncodedBatch:
        ids = list(map(self._ids, texts))
        return np.concatenate([np.empty(0, TOKEN), *ids]), np.array(
            list(map(len, ids)), np.int64
        )

    def _encode_together(self, words: list[str]) -> EncodedBatch:
        ids = self._ids(_SEPARATOR.join(words) + _SEPARATOR)
        separator_positions = np.flatnonzero(ids == self._separator)
        if len(separator_positions) != len(words):
            return self._encode_each(words)
        return (
            np.delete(ids, separator_positions),
            np.diff(separator_positions, prepend=-1) - 1,
        )

    def _encode_by_word(self, texts: pa.Array) -> EncodedBatch:
        data, offsets = byte_view(texts)
        is_boundary = _word_start_mask(data)
        # Trailing whitespace never starts a word, regardless of how the next text begins.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        starts, sizes = self._look_up(words.dictionary)[:, words.indices.to_numpy()]
        ids = self._cache.ids[concat_ranges(starts, sizes)].astype(TOKEN)
        return ids, np.diff(
            counts_to_offsets(sizes)[np.searchsorted(word_offsets, offsets)]
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache offset and token count of each distinct word, encoding and caching any misses."""
        data, offsets = byte_view(words)
        keys = fingerprint(data, offsets[:-1], np.diff(offsets))
        is_cached, cache_spans = self._cache.find(keys)
        # A text's first word could merge with the preceding separator, so it is encoded on its own.
        has_leading_space = _word_start_mask(data)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        for mask, encode in (
            (~is_cached & has_leading_space, self._encode_together),
            (~is_cached & ~has_leading_space, self._encode_each),
        ):
            miss_indices = np.flatnonzero(mask)
            miss_words = words.filter(mask).to_numpy(zero_copy_only=False).tolist()
            for chunk in iter_slices(len(miss_indices), _WORDS_AT_ONCE):
                cache_spans[:, miss_indices[chunk]] = self._cache.add(
                    keys[miss_indices[chunk]], *encode(miss_words[chunk])
                )
        return cache_spans


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a ``len(data) + 1`` mask of the spaces and line feeds whose next byte cannot start whitespace."""
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[spaces[~_MAY_OPEN_SPACE[data[spaces + 1]]]] = True
    return is_word_start


class _WordCache:
    """A direct-mapped cache of token ids, keyed by 64-bit word fingerprint. A slot collision evicts the older word."""

    def __init__(self, id_type: np.dtype):
        self.slots = np.zeros(
            CACHED_WORDS,
            [("key", np.uint64), ("start", np.uint32), ("size", np.uint32)],
        )
        self.ids = np.empty(CACHED_IDS, id_type)
        self.used = 0

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of cache hits, and the start and size of each word's ids, valid until the next call."""
        if self.used > 0.9 * CACHED_IDS:
            self.slots[:], self.used = 0, 0
        entries = self.slots[keys % CACHED_WORDS]
        return entries["key"] == keys, np.array(
            [entries["start"], entries["size"]], np.int64
        )

    def add(
        self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add words to the cache; return the start and size of each word's ids."""
        offsets = self.used + counts_to_offsets(sizes)
        if offsets[-1] > len(self.ids):
            self.ids = np.resize(self.ids, 2 * offsets[-1])
        self.ids[self.used : offsets[-1]], self.used = ids, offsets[-1]
        entries = np.empty(len(keys), self.slots.dtype)
        entries["key"], entries["start"], entries["size"] = keys, offsets[:-1], sizes
        self.slots[keys % CACHED_WORDS] = entries
        return offsets[:-1], sizes
