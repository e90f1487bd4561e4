"""Locality-sensitive hashing (LSH) of word sequences under edit distance, with exact alignment to verify matches.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucky (2016). At each step, a random walk emits the current word
and then advances or stays, based on a random bit determined by the step and the word. After an edit, the walks over two
sequences diverge until they resynchronize, so a small edit distance maps to a small Hamming distance. Sampling a few
coordinates of the embedding then gives an LSH key on which similar sequences are likely to collide.

Sequences are rows of word fingerprints, zero-padded to ``MAX_WORDS + 1``.
"""

import numpy as np

MAX_WORDS = 64
STEPS_PER_WORD = 2
KEYS_PER_WALK = 4
COORDINATES_PER_KEY = 3
_TRIALS, _WALKS_PER_TRY = 2000, 4


def to_padded_rows(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int = MAX_WORDS + 1
) -> np.ndarray:
    """Return ``words[start:end]`` for each start and end as a zero-padded row."""
    indices = starts[:, None] + np.arange(width)
    return np.where(
        indices < ends[:, None], words.take(indices, mode="clip"), np.uint64(0)
    )


class RandomWalks:
    """Hash parameters and sampled coordinates for a set of CGK random walks, each determined by its seed."""

    def __init__(self, seeds: range):
        rngs = [np.random.default_rng(seed) for seed in seeds]
        shape = (KEYS_PER_WALK, COORDINATES_PER_KEY)
        self.coins = np.stack(
            [_random_odd_uint64(rng, STEPS_PER_WORD * MAX_WORDS) for rng in rngs],
            axis=1,
        )
        self.coordinates = np.stack([rng.random(shape) for rng in rngs])
        self.weights = np.stack([_random_odd_uint64(rng, shape) for rng in rngs])

    def keys(self, sequences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute all LSH keys for each sequence. Keys only match between sequences of the same nominal length."""
        words = sequences.ravel()
        rows = np.arange(len(sequences))
        walks = np.arange(len(self.weights))
        positions = np.repeat(rows[:, None] * sequences.shape[1], len(walks), axis=1)
        embedded = np.empty(
            (STEPS_PER_WORD * lengths.max(), *positions.shape), np.uint64
        )
        for step_output, multipliers in zip(embedded, self.coins):
            step_output[:] = words[positions]
            positions += (step_output * multipliers).view(np.int64) < 0
        lengths = lengths[:, None, None, None]
        sampled_steps = (self.coordinates * STEPS_PER_WORD * lengths).astype(np.int64)
        sampled = embedded[
            sampled_steps, rows[:, None, None, None], walks[:, None, None]
        ]
        return (
            ((sampled + lengths.astype(np.uint64)) * self.weights)
            .sum(axis=-1)
            .reshape(len(rows), -1)
        )


def walks_for_recall(lengths: np.ndarray, max_edits: np.ndarray, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` on copies with the maximum allowed number of edits.

    The theoretical bounds are far too loose for short passages, so this simulates random sequences of the given
    lengths with random insertions, deletions and substitutions.
    """
    rng = np.random.default_rng(0)
    sample_idx = rng.integers(len(lengths), size=_TRIALS)
    originals, copies = np.zeros((2, _TRIALS, MAX_WORDS + 1), np.uint64)
    for original, copy, length, count in zip(
        originals, copies, lengths[sample_idx], max_edits[sample_idx]
    ):
        words = _random_odd_uint64(rng, length + count).tolist()
        edited = original[:length] = words[:length]
        for new_word, (position_draw, op_draw) in zip(
            words[length:], rng.random((count, 2))
        ):
            position = int(position_draw * len(edited))
            edited[position : position + int(op_draw < 2 / 3)] = [new_word] * int(
                op_draw > 1 / 3
            )
        copy[: min(length, len(edited))] = edited[:length]
    missed, count = np.arange(_TRIALS), 0
    while len(missed) > (1 - recall) * _TRIALS:
        walks, count = (
            RandomWalks(range(count, count + _WALKS_PER_TRY)),
            count + _WALKS_PER_TRY,
        )
        keys = [
            walks.keys(sequences[missed], lengths[sample_idx[missed]])
            for sequences in (originals, copies)
        ]
        missed = missed[np.not_equal(*keys).all(axis=1)]
    return count


def find_best_alignments(
    passages: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each passage's minimum edit distance to any span of its region, with that span's start and end."""
    # Each DP cell encodes edits * edit_cost + start, so taking the minimum also tracks the alignment's start.
    edit_cost = regions.shape[1] + 1
    columns = np.arange(edit_cost, dtype=np.int32)
    row = np.tile(columns, (len(regions), 1))
    final_row = row.copy()
    for i in range(lengths.max()):
        costs = row + edit_cost
        costs[:, 1:] = np.minimum(
            costs[:, 1:],
            row[:, :-1] + np.int32(edit_cost) * (regions != passages[:, i, None]),
        )
        row = (
            np.minimum.accumulate(costs - columns * edit_cost, axis=1)
            + columns * edit_cost
        )
        final_row[lengths == i + 1] = row[lengths == i + 1]
    edits, starts = np.divmod(final_row.min(axis=1), edit_cost)
    return edits, starts, final_row.argmin(axis=1)


def _random_odd_uint64(
    rng: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    return rng.bit_generator.random_raw(shape) | np.uint64(1)
