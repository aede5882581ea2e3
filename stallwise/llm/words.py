"""Vectorized tokenization of text batches, without allocating a Python object per token."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stallwise.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_bytes,
    mix64,
    run_offsets,
    ranges,
    run_sums,
)

# Token separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, in order, with ASCII letters lowercased."""

    content: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, separators: bytes
    ) -> TokenizedTexts:
        """Tokenize on spaces and the given separators. ``texts`` must not contain nulls."""
        raw_bytes, lengths = flatten_bytes(texts)
        translation_table = bytes(
            _SPACE if code in separators else code for code in range(256)
        ).lower()
        delimited = np.insert(raw_bytes, run_offsets(lengths)[:-1], _SPACE).tobytes()
        content = np.frombuffer(
            delimited.translate(translation_table) + b" " * 8, np.uint8
        )
        token_mask = content != _SPACE
        boundaries = np.flatnonzero(token_mask[1:] != token_mask[:-1]) + 1
        starts = np.ascontiguousarray(boundaries[::2])
        token_counts = np.diff(np.searchsorted(starts, run_offsets(lengths + 1)))
        return cls(content, starts, boundaries[1::2] - starts, token_counts)

    def spelled(self, selection: np.ndarray | None = None) -> pa.Array:
        """Return the selected tokens (all by default) as a binary array."""
        if selection is None:
            return to_binary_array(self.content[self.content != _SPACE], self.sizes)
        sizes = self.sizes[selection]
        return to_binary_array(
            self.content[ranges(self.starts[selection], sizes)], sizes
        )

    def stem_hashes(self, selection: np.ndarray, size: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``size`` bytes (at most 8) of each selected token."""
        return self._mixed_bytes(
            self.starts[selection], np.minimum(self.sizes[selection], size)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed in 8-byte chunks."""
        sizes = self.sizes
        token_hashes = self._mixed_bytes(self.starts, sizes)
        long_indices = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_indices] - 1) // 8
        offsets = ranges(1, extra_chunks) * 8
        token_indices = np.repeat(long_indices, extra_chunks)
        chunk_hashes = self._mixed_bytes(
            self.starts[token_indices] + offsets, sizes[token_indices] - offsets
        )
        token_hashes[long_indices] += run_sums(
            mix64(chunk_hashes + offsets.view(np.uint64)), extra_chunks
        )
        return token_hashes + sizes.view(np.uint64) * GOLDEN_RATIO_64

    def _mixed_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        return mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])


def shingle_hashes(
    token_hashes: np.ndarray, token_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of ``width`` tokens, and the shingle count per text.

    A text with fewer than ``width`` tokens yields one shingle, or none if it has no tokens.
    """
    offsets = run_offsets(token_counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[ranges(offsets[:-1], token_counts)] = token_hashes
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + offsets[-1]]
    shingle_counts = np.maximum(token_counts - width + 1, np.minimum(token_counts, 1))
    return mix64(rolling_hashes[ranges(offsets[:-1], shingle_counts)]), shingle_counts
