"""Task-local candidate generation and verification for one cell of the set similarity join."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from stallwise.llm.arrays import (
    lookup_sorted,
    flatten_bytes,
    run_offsets,
    run_indices,
    ranges,
    run_sums,
    unique_counts,
)
from stallwise.llm.frames import Columns
from stallwise.llm.set_signatures import SignatureScheme

_INITIAL_CANDIDATES = 8

# An element gets a column in the cell's bitmap if at least one in this many indexed sets contains
# it. This caps the bitmap at this many bits per element of each indexed set.
_COMMON_ELEMENT_DIVISOR = 16
_BITS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class _Sets:
    """A columnar batch of sets; ``shared`` holds the elements that also occur in another set."""

    ids: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    shared: np.ndarray
    n_shared: np.ndarray

    @classmethod
    def from_rows(cls, rows: pa.Table | pa.RecordBatch) -> _Sets:
        raw, n_bytes = flatten_bytes(rows["shared"])
        columns = (rows[name].to_numpy().copy() for name in ("set_id", "label", "size"))
        return cls(*columns, raw.view(np.uint64), n_bytes // 8)


class Cell:
    """A bounded number of sets, indexed by their signatures.

    Sets with the same label are already connected and are not compared. With ``merging``, each
    match merges two labels, so a group of near-duplicates costs about one comparison per member.

    Pages from one template share nearly all signatures without being similar. A probe with more
    postings to scan than the cell has sets is therefore prefiltered against a bitmap of all
    indexed sets.
    """

    def __init__(self, indexed_rows: pa.Table, scheme: SignatureScheme, merging: bool):
        self._scheme, self._merging = scheme, merging
        self._sets = sets = _Sets.from_rows(indexed_rows)
        self._starts = run_offsets(sets.n_shared)
        self._elements, self._numbers = np.unique(sets.shared, return_inverse=True)
        set_indices, signatures, reach = scheme.signatures(
            sets.shared, sets.n_shared, sets.sizes
        )
        order = np.argsort(signatures)
        self._owner = set_indices[order]
        self._signatures = signatures[order]
        self._reach = reach[order]

    def links_of(self, probe_rows: pa.RecordBatch) -> Columns:
        """Return similarity edges between sets from other cells and the indexed sets."""
        return self._search(_Sets.from_rows(probe_rows))

    def inner_links(self) -> Columns:
        """Return similarity edges among the indexed sets."""
        return self._search(self._sets)

    def _search(self, probes: _Sets) -> Columns:
        probe_indices, signatures, reach = self._scheme.signatures(
            probes.shared, probes.n_shared, probes.sizes
        )
        posting_starts = np.searchsorted(self._signatures, signatures)
        posting_lengths = (
            np.searchsorted(self._signatures, signatures, "right") - posting_starts
        )
        by_probe = np.argsort(probe_indices)
        sig_offsets = run_offsets(np.bincount(probe_indices, minlength=len(probes.ids)))
        element_ids, is_indexed = lookup_sorted(self._elements, probes.shared)
        scan_costs = np.bincount(probe_indices, posting_lengths, len(probes.ids))
        starts, edges = run_offsets(probes.n_shared), []
        for probe, is_candidate in self._promising(
            probes, np.where(is_indexed, element_ids, -1), scan_costs
        ):
            sig_indices = by_probe[sig_offsets[probe] : sig_offsets[probe + 1]]
            postings = ranges(posting_starts[sig_indices], posting_lengths[sig_indices])
            candidates = self._owner[postings]
            mask = is_candidate[candidates]
            mask &= self._sets.sizes[candidates] <= np.repeat(
                reach[sig_indices], posting_lengths[sig_indices]
            )
            mask &= probes.sizes[probe] <= self._reach[postings]
            mask &= self._sets.labels[candidates] != probes.labels[probe]
            if probes is self._sets:
                mask &= candidates > probe
            if mask.any():
                element_slice = slice(starts[probe], starts[probe + 1])
                probe_elements = element_ids[element_slice][is_indexed[element_slice]]
                edges += self._verified(
                    probes, probe, probe_elements, unique_counts(candidates[mask])[0]
                )
        names = ("set_id", "other_id", "n_common", "n_either")
        return dict(zip(names, np.array(edges, np.int64).reshape(-1, len(names)).T))

    def _promising(
        self, probes: _Sets, element_ids: np.ndarray, scan_costs: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe that may have a match, with a candidate mask over the indexed sets.

        One matrix product of the bitmaps gives every pair's overlap on frequent elements. Overlap
        on the remaining rare elements is bounded by the smaller of the two sets' rare counts.
        """
        sets = self._sets
        all_candidates = np.ones(len(self._sets.ids), bool)
        yield from (
            (probe, all_candidates)
            for probe in np.flatnonzero(
                (0 < scan_costs) & (scan_costs <= len(all_candidates))
            )
        )
        expensive_probes = np.flatnonzero(scan_costs > len(all_candidates))
        if not len(expensive_probes):
            return
        indexed_bits, indexed_n_rare = self._resident_bitmaps
        batch_size = max(_BITS_PER_BATCH // max(indexed_bits.shape), 1)
        for batch in np.split(
            expensive_probes, range(batch_size, len(expensive_probes), batch_size)
        ):
            probe_elements = element_ids[
                ranges(run_offsets(probes.n_shared)[batch], probes.n_shared[batch])
            ]
            probe_bits, probe_n_rare = self._bitmaps(
                probe_elements, probes.n_shared[batch]
            )
            max_overlaps = (probe_bits @ indexed_bits.T).astype(
                np.int64
            ) + np.minimum.outer(probe_n_rare, indexed_n_rare)
            is_candidate = self._scheme.is_similar(
                max_overlaps, np.add.outer(probes.sizes[batch], sets.sizes)
            )
            yield from (
                (batch[row], is_candidate[row])
                for row in np.flatnonzero(is_candidate.any(axis=1))
            )

    @cached_property
    def _columns(self) -> np.ndarray:
        """Each element's bitmap column, or -1 if rare. A trailing -1 handles unindexed elements."""
        is_frequent = np.bincount(self._numbers) * _COMMON_ELEMENT_DIVISOR >= len(
            self._sets.ids
        )
        return np.append(np.where(is_frequent, np.cumsum(is_frequent) - 1, -1), -1)

    @cached_property
    def _resident_bitmaps(self) -> tuple[np.ndarray, np.ndarray]:
        return self._bitmaps(self._numbers, self._sets.n_shared)

    def _bitmaps(
        self, element_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's bitmap of frequent elements and its count of rare indexed elements."""
        columns = self._columns[element_ids]
        width = self._columns.max() + 1
        bits = np.zeros(
            (len(lengths), width), np.float32 if width < 2**24 else np.float64
        )
        bits[run_indices(lengths)[columns >= 0], columns[columns >= 0]] = 1
        return bits, run_sums((columns < 0) & (element_ids >= 0), lengths)

    def _verified(
        self,
        probes: _Sets,
        probe: int,
        probe_elements: np.ndarray,
        candidates: np.ndarray,
    ) -> Iterator[tuple[int, int, int, int]]:
        """Verify candidates in growing batches, since an early match may prune the rest."""
        sets, batch_size = self._sets, _INITIAL_CANDIDATES
        in_probe = np.zeros(len(self._elements), bool)
        in_probe[probe_elements] = True
        while len(
            candidates := candidates[sets.labels[candidates] != probes.labels[probe]]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = batch_size * 4
            candidate_elements = self._numbers[
                ranges(self._starts[batch], sets.n_shared[batch])
            ]
            overlaps = run_sums(in_probe[candidate_elements], sets.n_shared[batch])
            size_sums = sets.sizes[batch] + probes.sizes[probe]
            for i in np.flatnonzero(self._scheme.is_similar(overlaps, size_sums)):
                candidate = batch[i]
                if sets.labels[candidate] != probes.labels[probe]:
                    yield probes.ids[probe], sets.ids[candidate], overlaps[i], (
                        size_sums - overlaps
                    )[i]
                    self._merge(probes, probes.labels[probe], sets.labels[candidate])

    def _merge(self, probes: _Sets, old_label: int, new_label: int) -> None:
        if self._merging:
            for labels in (probes.labels, self._sets.labels):
                labels[labels == old_label] = new_label
