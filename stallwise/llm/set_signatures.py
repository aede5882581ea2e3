"""Prefix-filter signatures for candidate generation in the size-aware set similarity join.

All sets use the same global element order, rarest first. Sufficiently similar sets share an element
within a *prefix* of about a fifth of each set at a threshold of 0.8, and two elements if the
prefixes are extended by one. A *heavy* (large) set is therefore added to the inverted list of each
prefix element, and scans those lists. A *light* (small) set enumerates the two-element subsets of
its extended prefix. These are far more selective, but their number grows quadratically with set
size (after Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees", 2018).
An inverted list key or a subset is called a *signature*.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stallwise.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    run_offsets,
    run_indices,
    ranges,
)

# Cost of shuffling one signature, measured in inverted list entries scanned.
STEPS_PER_SIGNATURE = 20


@dataclass(frozen=True)
class SignatureScheme:
    """Signature settings: the Jaccard threshold in percent and the maximum size of a light set."""

    percent: int
    boundary: int = 0

    def least_overlap(self, sizes: np.ndarray | int) -> np.ndarray:
        """Return the minimum overlap for a match, which is also the matching set's minimum size."""
        return -(-sizes * self.percent // 100)

    def prefix_lengths(self, sizes: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return prefix lengths excluding elements unique to a set; 0 if no match is possible."""
        return np.maximum(n_shared - np.maximum(self.least_overlap(sizes), 1) + 1, 0)

    def is_similar(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold exactly, using integer arithmetic."""
        return 100 * overlaps >= self.percent * (size_sums - overlaps)

    def signatures(
        self, shared: np.ndarray, n_shared: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each signature's set index, hash and *reach*, from sorted runs of shared elements.

        The reach is the maximum size of a matching set for which this can be the first common
        signature, given the number of elements remaining from that position.
        """
        starts = run_offsets(n_shared)[:-1]
        prefix_lengths = self.prefix_lengths(sizes, n_shared)
        # Also index a light set if it may match a heavy one, or if an overlap of one is enough.
        may_match_heavy = sizes >= self.least_overlap(self.boundary + 1)
        n_postings = prefix_lengths * (
            may_match_heavy | (self.least_overlap(sizes) < 2)
        )
        posting_sets = run_indices(n_postings)
        positions = ranges(0, n_postings)

        n_second_positions = np.minimum(prefix_lengths, n_shared - 1) * (
            sizes <= self.boundary
        )
        pair_counts = ranges(1, n_second_positions)
        pair_sets = np.repeat(run_indices(n_second_positions), pair_counts)
        first = ranges(0, pair_counts)
        second = np.repeat(pair_counts, pair_counts)
        pair_hashes = mix64(
            shared[starts[pair_sets] + first] * GOLDEN_RATIO_64
            + shared[starts[pair_sets] + second]
        )

        set_indices = np.concatenate([posting_sets, pair_sets])
        n_remaining = n_shared[set_indices] - np.concatenate([positions, second - 1])
        reach = n_remaining * (100 + self.percent) // self.percent - sizes[set_indices]
        hashes = np.concatenate([shared[starts[posting_sets] + positions], pair_hashes])
        return set_indices, hashes.view(np.int64), reach


def min_cost_boundary(
    sizes: np.ndarray, light_costs: np.ndarray, heavy_costs: np.ndarray
) -> int:
    """Return the light/heavy boundary that minimizes total cost. ``sizes`` must be ascending."""
    cost_deltas = np.append(0, np.cumsum(light_costs - heavy_costs))
    return int(np.append(0, sizes)[np.argmin(cost_deltas)])
