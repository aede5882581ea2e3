"""Style features for text quality scoring, hashed into a fixed number of columns.

Low-quality text often uses the same vocabulary as good prose, but differs in word shape and
repetition. Each word therefore contributes three kinds of term: the word itself, its shape, and how
often it and its n-gram repeat in the text. One additional term encodes the text length.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from stallwise.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    run_indices,
    unique_counts,
)
from stallwise.llm.words import WHITESPACE, TokenizedTexts

N_TERMS = 4096

# Character classes for word shapes. All other ASCII bytes form one class, non-ASCII bytes another.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (n for n, chars in enumerate(_CHAR_CLASSES) if chr(code) in chars),
            len(_CHAR_CLASSES) + code // 128,
        )
        for code in range(256)
    ]
)

_N_LEVELS = 16
_PHRASE_WORDS = (1, 3)
_FIRST_LEVEL_TERM = 4 * 8**3
_FIRST_WORD_TERM = _FIRST_LEVEL_TERM + _N_LEVELS * (len(_PHRASE_WORDS) + 1)
_TEXT_BITS = 16

MAX_TEXTS = 512


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return a row of ``N_TERMS`` counts per text, for at most ``MAX_TEXTS`` texts.

    Texts without words get a row of zeros.
    """
    words = TokenizedTexts.split(texts, WHITESPACE)
    text_indices = run_indices(words.per_text)
    hashes = words.hashes()
    row_starts = text_indices * N_TERMS
    n_elements = len(texts) * N_TERMS
    word_buckets = (hashes >> 32).view(np.int64) * (N_TERMS - _FIRST_WORD_TERM) >> 32
    terms = [
        row_starts + _word_shapes(texts, words, text_indices),
        row_starts + word_buckets + _FIRST_WORD_TERM,
    ]
    counts = np.bincount(np.concatenate(terms), minlength=n_elements).reshape(
        -1, N_TERMS
    )

    histograms = [
        _phrase_frequency_histogram(hashes, text_indices, width, len(texts))
        for width in _PHRASE_WORDS
    ]
    # Weight the length feature at one count per eight words.
    length_one_hot = np.eye(_N_LEVELS, dtype=np.int64)[_log2_bucket(words.per_text)]
    histograms.append(length_one_hot * ((words.per_text + 7) // 8)[:, None])
    counts[:, _FIRST_LEVEL_TERM:_FIRST_WORD_TERM] = np.hstack(histograms)
    return counts


def _word_shapes(
    texts: pa.Array, words: TokenizedTexts, text_indices: np.ndarray
) -> np.ndarray:
    """Encode each word's first, middle and last byte classes, and one of four length buckets."""
    raw, _ = flatten_bytes(texts)
    starts = words.starts - text_indices - 1
    sizes = words.sizes
    shapes = (sizes > 1).astype(np.int64) + (sizes > 4) + (sizes > 24)
    for positions in starts, starts + (sizes >> 1), starts + sizes - 1:
        shapes = shapes << 3 | _CHAR_CLASS_BY_BYTE[raw[positions]]
    return shapes


def _phrase_frequency_histogram(
    hashes: np.ndarray, text_indices: np.ndarray, width: int, n_texts: int
) -> np.ndarray:
    """Count each text's ``width``-word n-grams, bucketed by in-text frequency: 1, 2-3, 4-7..."""
    n_ngrams = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:n_ngrams]
    for offset in range(1, width):
        ngram_hashes = mix64(
            ngram_hashes * GOLDEN_RATIO_64 + hashes[offset : offset + n_ngrams]
        )
    keys = (
        text_indices[:n_ngrams].view(np.uint64) << 64 - _TEXT_BITS
        | ngram_hashes >> _TEXT_BITS
    )
    unique_keys, counts = unique_counts(
        keys[text_indices[:n_ngrams] == text_indices[width - 1 :]]
    )
    flat_indices = (unique_keys >> 64 - _TEXT_BITS).view(
        np.int64
    ) * _N_LEVELS + _log2_bucket(counts)
    return np.bincount(flat_indices, counts, n_texts * _N_LEVELS).reshape(-1, _N_LEVELS)


def _log2_bucket(counts: np.ndarray) -> np.ndarray:
    return np.clip(np.frexp(counts)[1] - 1, 0, _N_LEVELS - 1)
