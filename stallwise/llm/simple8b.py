"""Simple-8b coding of token ids (Anh and Moffat, "Index Compression Using 64-Bit Words", 2010).

The top four bits of a word select how the remaining 60 are split into equal slots. A slot stores an
id plus one. A zero slot is an *escape*: the next slot then stores ``id - ESCAPE_FROM + 1``. As a
result, a vocabulary of up to 65,534 ids never needs slots wider than 15 bits, and any 32-bit id can
be encoded. Each block starts a new word and can be decoded independently.
"""

from __future__ import annotations

import numpy as np

from stallwise.llm.arrays import run_offsets, ranges

# Slots per word and bits per slot, indexed by selector. Zero-bit slots encode a run of ones.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

ESCAPE_FROM = (1 << 15) - 1
_PAYLOAD_BITS = 60


def encode(ids: np.ndarray, block_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode consecutive blocks of ids, returning the words and the word count per block."""
    escaped = np.flatnonzero(ids >= ESCAPE_FROM)
    codes = ids.astype(np.uint32)
    codes[escaped] -= ESCAPE_FROM
    codes = np.insert(codes + 1, escaped, 0)
    bounds = run_offsets(block_lengths)
    bounds += np.searchsorted(escaped, bounds)

    best_selectors = _best_selectors(codes, bounds)
    starts = _word_starts(best_selectors, bounds)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(BITS):
        word_indices = np.flatnonzero(selectors == selector)
        code_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(SLOTS[selector]):
            payload |= codes[code_starts + slot].astype(np.uint64) << int(
                slot * BITS[selector]
            )
        words[word_indices] |= payload
    return words, np.diff(np.searchsorted(starts, bounds))


def decode(
    words: np.ndarray, words_per_run: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode consecutive runs of whole blocks, returning the ids and the id count per run."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = run_offsets(SLOTS[selectors])
    codes = np.ones(offsets[-1], np.uint32)
    for selector in np.flatnonzero(BITS):
        word_indices = np.flatnonzero(selectors == selector)
        bits = int(BITS[selector])
        code_starts = offsets[word_indices]
        payload = words[word_indices]
        for slot in range(SLOTS[selector]):
            codes[code_starts + slot] = payload >> slot * bits & (1 << bits) - 1
    is_id = codes != 0
    escapes = np.flatnonzero(~is_id)
    codes -= 1
    codes[escapes + 1] += ESCAPE_FROM
    bounds = offsets[run_offsets(words_per_run)]
    return codes[is_id], np.diff(bounds - np.searchsorted(escapes, bounds))


def _best_selectors(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most codes from each position within its block.

    Selectors are tried in ascending order of slot count. If one fits, all earlier ones also fit.
    """
    lengths = np.diff(bounds)
    n_remaining = np.minimum(-ranges(-lengths, lengths), SLOTS[0]).astype(np.uint8)
    padded = np.append(codes, np.zeros(SLOTS[0], codes.dtype))
    best = np.full(len(codes), len(SLOTS) - 1, np.uint8)
    window_or, window_size = codes.copy(), 1
    for selector in np.flatnonzero(BITS)[-2::-1]:
        for slot in range(window_size, SLOTS[selector]):
            window_or |= padded[slot : slot + len(codes)]
        window_size = int(SLOTS[selector])
        fits = (window_or < 1 << int(BITS[selector])) & (n_remaining >= window_size)
        if not fits.any():
            return best
        best -= fits
    positions = np.flatnonzero(fits)
    ones_cumsum = run_offsets(padded == 1)
    for slots in SLOTS[BITS == 0]:
        best[positions] -= (
            ones_cumsum[positions + slots] - ones_cumsum[positions] == slots
        ) & (n_remaining[positions] >= slots)
    return best


def _word_starts(best_selectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the offset of each word's first code, advancing all blocks one word per iteration."""
    is_start = np.zeros(len(best_selectors), bool)
    positions, ends = bounds[:-1], bounds[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        is_start[positions] = True
        positions = positions + SLOTS[best_selectors[positions]]
    return np.flatnonzero(is_start)
