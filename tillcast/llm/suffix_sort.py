"""Task-local steps of :mod:`tillcast.llm.suffix_dedup`: extracting suffixes and sorting them within a bucket.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the position inside it whose prefix
has the lowest hash. Equal windows have the same anchor offset, and neighbouring windows usually share an anchor. Only
suffixes that start at anchors therefore need to be shuffled, each with the preceding bytes that its windows cover, and
equal windows are still grouped under the same prefix. Hashes only select anchors; equality is checked on the bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.llm.arrays import (
    HASH_MULTIPLIER,
    changes,
    sliding_uint64,
    splitmix64,
    concat_ranges,
    find_runs,
    stable_argsort,
    iter_slices,
)

# Windows scanned per chunk, small enough to fit in the CPU cache.
_SCAN_WINDOWS = 1 << 16
_RANK_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_RANK_BITS = np.uint64(0xFFFFFFFF00000000)
_PLACE_BITS = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SuffixRecordLayout:
    """Byte layout of a suffix record for windows of ``length`` bytes.

    A record holds the ``reach`` bytes before the anchor and ``length`` bytes starting at it, zeroed outside its
    windows. Two 16-bit offsets follow: how far before the anchor its last and its first window start.
    """

    length: int

    @property
    def lead(self) -> int:
        return min(16, max(1, self.length // 4))

    @property
    def reach(self) -> int:
        return self.length - self.lead

    @property
    def width(self) -> int:
        return self.reach + self.length + 4

    @property
    def side(self) -> int:
        return self.reach // 2

    @property
    def key_type(self) -> str:
        return f"S{self.lead + self.side + 8}"

    def leads(self, records: np.ndarray) -> np.ndarray:
        """Return the prefix of each suffix: its first ``lead`` bytes."""
        return records[:, self.reach : self.reach + self.lead]

    def stems(self, halves: np.ndarray) -> np.ndarray:
        """Return each half-record's stem: its prefix, then the ``side`` bytes after or before it common to all its windows."""
        after, before = (
            halves[:, self.reach + shift :][:, : self.side]
            for shift in (self.lead, -self.side)
        )
        use_before = self.window_range(halves)[1, :, None] > self.side
        return np.hstack([self.leads(halves), np.where(use_before, before, after)])

    def range_keys(
        self, halves: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the stems salted with a hash of their origin, so that even a very common passage can span buckets."""
        salts = (
            splitmix64(splitmix64(doc_ids) ^ positions.astype(np.uint64))
            .view(np.uint8)
            .reshape(-1, 8)
        )
        return as_byte_strings(np.hstack([self.stems(halves), salts]))

    def halve(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split each record into the windows that start at most ``side`` bytes before the anchor and the rest.

        Return the non-empty halves and the index of the record each came from.
        """
        min_offsets, max_offsets = self.window_range(records)
        min_offsets = np.append(min_offsets, np.maximum(min_offsets, self.side + 1))
        max_offsets = np.append(np.minimum(max_offsets, self.side), max_offsets)
        source_indices = np.tile(np.arange(len(records)), 2)[min_offsets <= max_offsets]
        return (
            self.restrict(
                records[source_indices],
                min_offsets[min_offsets <= max_offsets],
                max_offsets[min_offsets <= max_offsets],
            ),
            source_indices,
        )

    def restrict(
        self, records: np.ndarray, min_offsets: np.ndarray, max_offsets: np.ndarray
    ) -> np.ndarray:
        """Restrict records in place to the windows starting ``min_offsets`` to ``max_offsets`` bytes before the anchor."""
        extent = np.stack([min_offsets, max_offsets], axis=1).astype("<u2")
        columns = np.arange(self.width, dtype=np.uint16)
        # Columns before the first window wrap around to large unsigned values, so one comparison zeroes both ends.
        records *= (
            columns - (self.reach - extent[:, 1:])
            < self.length + extent[:, 1:] - extent[:, :1]
        )
        records[:, -4:] = extent.view(np.uint8)
        return records

    def window_range(self, records: np.ndarray) -> np.ndarray:
        """Return how far before the anchor each record's last and first window start."""
        return np.ascontiguousarray(records[:, -4:]).view("<u2").astype(np.int64).T


class RecordSpans(NamedTuple):
    """Text spans, each given by a record index and by start and end offsets relative to that record's anchor."""

    records: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View rows of bytes as fixed-width strings that NumPy can sort and search."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def iter_anchored_suffixes(
    data: np.ndarray, offsets: np.ndarray, layout: SuffixRecordLayout
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of records that cover every window exactly once, with each record's row and anchor position."""
    for scan in iter_slices(len(data) - layout.length + 1, _SCAN_WINDOWS):
        chunk = data[scan.start : scan.stop + layout.length - 1]
        run_starts, run_lengths, anchors = _find_anchor_runs(chunk, layout)
        rows = np.searchsorted(offsets, scan.start + anchors, "right") - 1
        positions = scan.start + anchors - offsets[rows]
        max_offsets = np.minimum(anchors - run_starts, positions)
        min_offsets = np.maximum(
            anchors - (run_starts + run_lengths - 1),
            scan.start + anchors + layout.length - offsets[rows + 1],
        )
        is_valid = min_offsets <= max_offsets
        records = sliding_window_view(
            np.pad(chunk, (layout.reach, layout.width)), layout.width
        )[anchors[is_valid]]
        yield layout.restrict(
            records, min_offsets[is_valid], max_offsets[is_valid]
        ), rows[is_valid], positions[is_valid]


def _find_anchor_runs(
    chunk: np.ndarray, layout: SuffixRecordLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and anchor of each run of consecutive windows that share an anchor."""
    n_prefixes = len(chunk) - layout.lead + 1
    words = sliding_uint64(chunk) << np.uint64(8 * max(0, 8 - layout.lead))
    hashes = (
        words[:n_prefixes] * HASH_MULTIPLIER
        ^ words[max(0, layout.lead - 8) :][:n_prefixes]
    )
    minimizers = hashes * _RANK_MULTIPLIER & _RANK_BITS | np.arange(
        n_prefixes, dtype=np.uint64
    )
    covered = 1
    while covered <= layout.reach:
        step = min(covered, layout.reach + 1 - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    run_starts, run_lengths = find_runs(changes(minimizers))
    return (
        run_starts,
        run_lengths,
        (minimizers[run_starts] & _PLACE_BITS).astype(np.int64),
    )


def multikey_quicksort(
    words: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``length`` bytes at ``starts``; return the order and a mask of where each distinct one begins.

    ``words`` is the text as returned by :func:`~tillcast.llm.arrays.sliding_uint64`. Strings are quicksorted on one
    eight-byte key at a time, and only ties go on to the next key. All tied groups at one depth are sorted in one pass.
    """
    order = np.arange(len(starts))
    is_group_start = np.arange(len(starts)) == 0
    tied = np.arange(len(starts))
    for depth in range(0, length, 8):
        keys = words[starts[order[tied]] + depth].byteswap() >> np.uint64(
            8 * max(0, depth + 8 - length)
        )
        permutation = np.argsort(keys, kind="quicksort")
        if depth:
            permutation = permutation[
                stable_argsort(np.cumsum(is_group_start[tied])[permutation])
            ]
        order[tied] = order[tied[permutation]]
        is_group_start[tied] = boundaries = is_group_start[tied] | changes(
            keys[permutation]
        )
        tied = tied[~(boundaries & np.roll(boundaries, -1))]
    return order, is_group_start


def find_repeats(
    records: np.ndarray,
    doc_ids: np.ndarray,
    on_boundary: np.ndarray,
    layout: SuffixRecordLayout,
) -> tuple[RecordSpans, RecordSpans]:
    """Return the spans that also occur in a document with a smaller id in this bucket, and the unresolved windows.

    A window with no such match is unresolved if its record is ``on_boundary``, since other buckets may hold a match.
    """
    words, (min_offsets, max_offsets) = sliding_uint64(
        records.ravel()
    ), layout.window_range(records)

    def get_doc_id_bounds(
        indices: np.ndarray, offsets: np.ndarray | int, length: int
    ) -> np.ndarray:
        """Return the minimum and maximum document id among the occurrences of each string."""
        order, is_group_start = multikey_quicksort(
            words, indices * layout.width + layout.reach - offsets, length
        )
        (starts, counts), sorted_ids, bounds = (
            find_runs(is_group_start),
            doc_ids[indices[order]],
            np.empty((2, len(indices)), np.int64),
        )
        for row, reducer in zip(bounds, (np.minimum, np.maximum)):
            row[order] = np.repeat(reducer.reduceat(sorted_ids, starts), counts)
        return bounds

    # Prefilter: equal windows share the prefix and half of the other bytes, after or before it. Most suffixes have no match.
    is_candidate = on_boundary.copy()
    for offsets in (0, layout.side):
        is_candidate |= np.not_equal(
            *get_doc_id_bounds(
                np.arange(len(records)), offsets, layout.lead + layout.side
            )
        )
    candidates = np.flatnonzero(is_candidate)

    # Whole-record duplicates are resolved directly. The remaining records are expanded into one suffix per window.
    is_duplicate = (
        get_doc_id_bounds(candidates, layout.reach, layout.width)[0]
        < doc_ids[candidates]
    )
    duplicates = candidates[is_duplicate]
    candidates = candidates[~is_duplicate]
    window_counts = max_offsets[candidates] - min_offsets[candidates] + 1
    offsets, candidates = concat_ranges(
        min_offsets[candidates], window_counts
    ), np.repeat(candidates, window_counts)
    is_repeat = (
        get_doc_id_bounds(candidates, offsets, layout.length)[0] < doc_ids[candidates]
    )
    is_unresolved = on_boundary[candidates] & ~is_repeat
    repeats = RecordSpans(
        np.concatenate([duplicates, candidates[is_repeat]]),
        -np.concatenate([max_offsets[duplicates], offsets[is_repeat]]),
        layout.length - np.concatenate([min_offsets[duplicates], offsets[is_repeat]]),
    )
    return repeats, RecordSpans(
        candidates[is_unresolved],
        -offsets[is_unresolved],
        layout.length - offsets[is_unresolved],
    )
