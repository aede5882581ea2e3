"""Term extraction and feature selection for toxicity scoring.

Every word is a term. However, a few words can make a long text toxic, and with equal weights its
nearest neighbours merely share its language and topic. *Discriminative* terms, those associated
with the toxic label in the examples, are therefore upweighted by their log-odds (following Debole
and Sebastiani, "Supervised Term Weighting for Automated Text Categorization", 2003). A word's byte
prefix serves as a crude, language-independent stem and is added as a term if it is discriminative.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.arrays import (
    lookup_sorted,
    factorize_hashes,
    run_indices,
    unique_counts,
)
from stallwise.llm.block_max import SparseVectors
from stallwise.llm.frames import Columns, map_batches, pieces, checkpoint_and_cleanup
from stallwise.llm.words import NON_ALPHANUMERIC, TokenizedTexts

TEXT_BATCH_BYTES = 2 << 20
STEM_BYTES = (4, 5, 6)

# Number of cross-validation folds. Settings are evaluated on each using the other folds' labels.
FOLDS = 4

_MIN_TOXIC_EXAMPLES = 2
_FALSE_DISCOVERY_RATE = 0.25
_PREFILTER_BITS = 20


def extract_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the texts and split them into words."""
    return TokenizedTexts.split(pc.utf8_lower(texts), NON_ALPHANUMERIC)


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of all example ``words`` and selected ``stems``. Term ids follow that order."""

    words: np.ndarray
    stems: np.ndarray

    def __len__(self) -> int:
        return len(self.words) + len(self.stems)

    def terms_in(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and term id of each term occurrence.

        Out-of-vocabulary words get ids from ``len(self)`` upwards, which vary between calls.
        """
        unique_hashes, inverse = factorize_hashes(words.hashes())
        positions, is_known = lookup_sorted(self.words, unique_hashes)
        term_ids = [
            np.where(is_known, positions, len(self) + np.arange(len(unique_hashes)))[
                inverse
            ]
        ]
        word_indices = [np.arange(len(inverse))]
        for stem_word_indices, hashes in _stem_hashes(words) if len(self.stems) else ():
            candidates = np.flatnonzero(
                self._sieve[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
            )
            positions, is_known = lookup_sorted(self.stems, hashes[candidates])
            word_indices.append(stem_word_indices[candidates[is_known]])
            term_ids.append(positions[is_known] + len(self.words))
        return np.concatenate(word_indices), np.concatenate(term_ids)

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.stems >> 64 - _PREFILTER_BITS] = True
        return prefilter


def term_counts(
    words: TokenizedTexts, word_indices: np.ndarray, term_ids: np.ndarray
) -> SparseVectors:
    """Compute per-text term frequencies from the output of :meth:`Vocabulary.terms_in`."""
    pairs, counts = unique_counts(
        run_indices(words.per_text)[word_indices] << 32 | term_ids
    )
    lengths = np.bincount(pairs >> 32, minlength=len(words.per_text))
    return SparseVectors(pairs.astype(np.int32), counts.astype(np.int32), lengths)


def count_by_label(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``term``.

    Both columns are arrays with one count per fold. ``is_word`` distinguishes words from stems.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in pieces(batches, TEXT_BATCH_BYTES):
            words = extract_words(batch["text"])
            groups = batch["fold"].to_numpy() + FOLDS * batch["toxic"].to_numpy(
                zero_copy_only=False
            )
            whole_words = np.arange(len(words.sizes)), words.hashes()
            for term_kind, (word_indices, hashes) in enumerate(
                [whole_words, *_stem_hashes(words)]
            ):
                term_hashes, term_ids = factorize_hashes(hashes)
                term_freqs = term_counts(words, word_indices, term_ids)
                keys = term_freqs.terms * np.int64(2 * FOLDS) + np.repeat(
                    groups, term_freqs.lengths
                )
                keys, counts = unique_counts(keys)
                yield {
                    "term": term_hashes[keys // (2 * FOLDS)].view(np.int64),
                    "is_word": np.full(len(keys), term_kind == 0),
                    "group": keys % (2 * FOLDS),
                    "count": counts,
                }

    def build_fold_sums(first_group: int) -> str:
        sums = (
            f"sum(IF(group = {first_group + fold}, count, 0))" for fold in range(FOLDS)
        )
        return f"array({', '.join(sums)})"

    counts_df = map_batches(
        examples, count_partition, "term long, is_word boolean, group long, count long"
    )
    aggregations = map(
        F.expr,
        [
            f"{build_fold_sums(0)} AS clean",
            f"{build_fold_sums(FOLDS)} AS toxic",
            "sum(count) AS all",
        ],
    )
    return checkpoint_and_cleanup(
        counts_df.groupBy("term", "is_word").agg(*aggregations)
    )


def select_discriminative_terms(
    counts: DataFrame, n_toxic: np.ndarray, n_clean: np.ndarray, clean_weight: float
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and its log-odds: one row per held-out fold, then one for all data.

    ``n_toxic`` and ``n_clean`` are the example counts per fold. ``clean_weight`` is the sampling
    weight of a clean example relative to a toxic one.
    """
    has_min_support = (
        F.aggregate("toxic", F.lit(0).cast("long"), F.try_add) >= _MIN_TOXIC_EXAMPLES
    )
    candidates = counts.filter(has_min_support).toArrow().combine_chunks()
    toxic, clean = (
        pc.list_flatten(candidates[name]).to_numpy().reshape(-1, FOLDS)
        for name in ("toxic", "clean")
    )
    hashes = candidates["term"].to_numpy().view(np.uint64)
    is_word = candidates["is_word"].to_numpy()
    log_odds = np.array(
        [
            _log_odds(
                toxic @ mask, clean @ mask, n_toxic @ mask, n_clean @ mask, clean_weight
            )
            for mask in 1 - np.eye(FOLDS + 1, FOLDS, dtype=np.int64)
        ]
    )
    words = (
        counts.filter("is_word")
        .select("term")
        .toArrow()["term"]
        .to_numpy()
        .view(np.uint64)
    )
    vocabulary = Vocabulary(
        np.sort(words), np.sort(hashes[log_odds.any(axis=0) & ~is_word])
    )
    order = np.argsort(hashes)
    vocab_log_odds = np.zeros((FOLDS + 1, len(vocabulary)), np.float32)
    positions, is_tested = lookup_sorted(
        hashes[order], np.append(vocabulary.words, vocabulary.stems)
    )
    vocab_log_odds[:, is_tested] = log_odds[:, order[positions[is_tested]]]
    return vocabulary, vocab_log_odds


def _log_odds(
    toxic: np.ndarray,
    clean: np.ndarray,
    n_toxic: int,
    n_clean: int,
    clean_weight: float,
) -> np.ndarray:
    """Return the log-odds of toxicity given each term, or 0 if not significantly positive.

    The likelihood-ratio test threshold is corrected for multiple comparisons (Benjamini and
    Hochberg, 1995).
    """

    def log_likelihood(*class_counts: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of the class counts under their empirical rates."""
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(sum(class_counts), 1))
            for n in class_counts
        )

    llr = (
        log_likelihood(toxic, clean)
        + log_likelihood(n_toxic - toxic, n_clean - clean)
        - log_likelihood(n_toxic, n_clean)
    )
    is_tested = toxic >= _MIN_TOXIC_EXAMPLES
    predicts_toxic = (
        is_tested & (toxic > clean_weight * clean) & (toxic * n_clean > clean * n_toxic)
    )
    sorted_llr = np.sort(llr[predicts_toxic])[::-1]
    thresholds = (
        _FALSE_DISCOVERY_RATE
        * np.arange(1, len(sorted_llr) + 1)
        / max(is_tested.sum(), 1)
    )
    is_significant = predicts_toxic & (
        llr >= sorted_llr[np.exp(-sorted_llr) <= thresholds].min(initial=np.inf)
    )
    return np.where(
        is_significant, np.log((toxic + 0.5) / (clean_weight * clean + 0.5)), 0
    )


def _stem_hashes(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length, yield the indices of the words that exceed it and their stem hashes."""
    for size in STEM_BYTES:
        word_indices = np.flatnonzero(words.sizes > size)
        yield word_indices, ~words.stem_hashes(word_indices, size)
