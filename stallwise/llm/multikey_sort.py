"""Phrase counting with a multikey three-way quicksort of suffix pointers.

Based on Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings" (1997). Suffixes
that share their first *d* words are partitioned by whether the next word is less than, equal to or
greater than a pivot. The equal partition shares one more word, so its size is that phrase's count.
Partitions smaller than the minimum count cannot contain a frequent phrase and are pruned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stallwise.llm.arrays import run_offsets, ranges, run_sums

# Sentinel word ID that terminates a suffix.
END = 0


@dataclass(frozen=True)
class Phrases:
    """Phrases as parallel arrays: ``starts`` (of one occurrence), ``lengths`` and ``counts``."""

    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    comparisons: int


def build_terminated_suffixes(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the given ranges of word IDs, terminating each with ``END``."""
    suffixes = np.append(word_ids, word_ids.dtype.type(END))[
        ranges(starts, lengths + 1)
    ]
    suffixes[run_offsets(lengths + 1)[1:] - 1] = END
    return suffixes


def find_frequent_prefixes(
    suffixes: np.ndarray, min_count: int, least_length: int = 1
) -> Phrases:
    """Find the prefixes shared by at least ``min_count`` of the terminated suffixes.

    Each iteration splits all active partitions in one vectorised step. Pivots are chosen at random,
    which affects the running time but never the result.
    """
    cursors = np.flatnonzero(np.append(END, suffixes)[:-1] == END)
    sizes = np.array([len(cursors)])
    depths = np.zeros(1, np.int64)
    rng = np.random.default_rng(0)
    results = [np.zeros((3, 0), np.int64)]
    comparisons = 0
    while len(cursors):
        comparisons += len(cursors)
        word_ids = suffixes[cursors]
        pivot_idx = run_offsets(sizes)[:-1] + rng.integers(sizes)
        pivots = np.repeat(word_ids[pivot_idx], sizes)
        below = word_ids < pivots
        above = word_ids > pivots
        n_below = run_sums(below, sizes)
        n_above = run_sums(above, sizes)
        n_equal = np.where(word_ids[pivot_idx] == END, 0, sizes - n_below - n_above)

        should_emit = (n_equal >= min_count) & (depths + 1 >= least_length)
        results.append(
            np.stack([cursors[pivot_idx] - depths, depths + 1, n_equal])[:, should_emit]
        )

        equal, next_partitions = ~(below | above), []
        for side, size, step in (
            (below, n_below, 0),
            (equal, n_equal, 1),
            (above, n_above, 0),
        ):
            is_active = size >= min_count
            active_cursors = cursors.compress(side & np.repeat(is_active, sizes))
            next_partitions.append(
                (active_cursors + step, size[is_active], depths[is_active] + step)
            )
        cursors, sizes, depths = map(np.concatenate, zip(*next_partitions))
    return Phrases(*np.concatenate(results, axis=1), comparisons)
