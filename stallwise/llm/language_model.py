"""Score texts with an n-gram language model represented as a weighted backoff automaton.

Each history is a state. Each n-gram seen in training is an arc, weighted by its smoothed
log-probability. For any other word, a state has a failure arc to the next shorter history, weighted
by the probability mass reserved by smoothing (Allauzen, Mohri and Roark, 2003).

The model is not pruned, so the full automaton grows with the corpus and is never materialized in
one place. Spark counts the n-grams across all training texts, and each block of documents builds
only the states and arcs reachable from its own texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    factorize_hashes,
    run_offsets,
    ranges,
    run_sums,
    unique_counts,
)
from stallwise.llm.counting import BLOCK_BYTES, Block, BlockedCorpus, grand_totals
from stallwise.llm.frames import Columns, select_texts

ROOT = 0

_END_HASH = np.uint64(0)
_LANE_TOKENS = 128
_SCORES_SCHEMA = """
    doc_id long, text_hash long, in_training boolean, n_tokens long, n_known long,
    train_tokens long, unigram_score double, score double, n_backoffs long"""


@dataclass(frozen=True)
class Smoothing:
    """Interpolated smoothing: ``P(w|h) = (c(hw) + m * P(w|shorter h)) / (c(h) + m)``.

    As in Witten-Bell smoothing, the backoff mass ``m`` grows with the number of distinct words that
    follow ``h``. That number is estimated with Heaps' law as ``strength * c(h) ** growth``, which
    avoids shuffling all successors of a frequent word to a single task. Unigrams use add-one
    smoothing, with one extra entry for all out-of-vocabulary words.
    """

    order: int = 3
    strength: float = 16.0
    growth: float = 0.7

    def __post_init__(self) -> None:
        if self.order < 1 or self.strength <= 0:
            raise InputError("the order and the strength of smoothing must be positive")

    def left_over(self, history_counts: np.ndarray) -> np.ndarray:
        """Return each history's backoff weight: the probability reserved for the lower order."""
        mass = self.strength * np.maximum(history_counts, 1) ** self.growth
        return mass / (history_counts + mass)


def score_texts(
    docs: DataFrame,
    train_filter: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents matching ``train_filter``, then score all documents.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended. Each output
    row has ``doc_id``, ``text_hash``, ``in_training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``unigram_score`` and ``score`` (log10 probabilities of the text),
    ``n_backoffs`` (failure arcs taken) and ``perplexity``. N-grams are identified by 64-bit hashes.

    A null or empty text has only the end token, and long texts are not truncated. Duplicate rows
    are trained on and scored once per occurrence. A null ``train_filter`` is treated as false. If
    the training set is empty, every token is out of vocabulary and has probability 1.
    """
    texts = select_texts(docs, in_training=F.coalesce(train_filter, F.lit(False)))
    corpus = BlockedCorpus(texts, block_bytes)
    ngram_counts = [
        corpus.count(partial(_count, size=n + 1)) for n in range(smoothing.order)
    ]
    n_tokens, vocab_size = grand_totals(ngram_counts[0])
    score_fn = partial(
        _score_block, smoothing=smoothing, train_tokens=n_tokens, train_words=vocab_size
    )
    scores = corpus.with_counts(ngram_counts, score_fn, _SCORES_SCHEMA)
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


class _TokenStream:
    """A block's tokens as a flat array. An end token precedes every text, including the first."""

    def __init__(self, block: Block):
        self.end = len(block.vocabulary)
        self.per_text = block.per_text + 1
        self.labels = np.insert(
            block.words, run_offsets(block.per_text), self.end
        ).astype(np.int32)
        self._hashes = np.append(block.vocabulary, _END_HASH)
        self._history = np.append(0, ranges(1, self.per_text)).astype(np.int32)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and hash key of each n-gram contained within a single text."""
        keys = token_hashes = self._hashes[self.labels]
        for _ in range(size - 1):
            keys = mix64(
                np.roll(keys, 1) * GOLDEN_RATIO_64 + token_hashes + GOLDEN_RATIO_64
            )
        positions = np.flatnonzero(self._history >= size - 1)
        return positions, keys[positions]

    def numbered(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Assign n-gram ids in key order. Return the id per position and one position per id."""
        positions, keys = self.ngrams(size)
        unique_keys, ngram_ids = factorize_hashes(keys)
        id_by_position = np.zeros_like(self.labels)
        position_by_id = np.zeros(len(unique_keys), np.int32)
        id_by_position[positions], position_by_id[ngram_ids] = ngram_ids, positions
        return id_by_position, position_by_id


@dataclass(frozen=True)
class Automaton:
    """Backoff automaton with arcs indexed by ``state * n_labels + label``.

    Each state has one failure arc. The root has an arc for every label, so backoff always
    terminates.
    """

    n_labels: int
    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state on its label, in place. Return the weights and backoff counts."""
        weights = np.zeros(len(states))
        n_backoffs = np.zeros(len(states), np.uint8)
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.n_labels + labels[pending]
            )
            has_arc = arcs >= 0
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
            n_backoffs[pending] += 1
        return weights, n_backoffs

    def traverse(
        self, labels: np.ndarray, context_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume the labels in order and return each one's weight and backoff count.

        A state depends only on the last ``context_length`` labels, so the sequence is split into
        lanes for vectorized processing. Each lane first warms up on that many preceding labels.
        """
        lane_starts = np.arange(0, len(labels), _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT)
        weights = np.zeros((len(lane_starts), _LANE_TOKENS))
        n_backoffs = np.zeros(weights.shape, np.uint8)
        for offset in range(-context_length, _LANE_TOKENS):
            step_result = self.step(
                states, labels.take(lane_starts + offset, mode="clip")
            )
            if offset >= 0:
                weights[:, offset], n_backoffs[:, offset] = step_result
        return weights.ravel()[: len(labels)], n_backoffs.ravel()[: len(labels)]


def _build_automaton(
    stream: _TokenStream,
    counts: list[np.ndarray],
    smoothing: Smoothing,
    normalizer: int,
) -> Automaton:
    """Build the part of the automaton reachable from the stream.

    ``normalizer`` is the denominator of the unigram probabilities. N-grams of each size below the
    model order are assigned consecutive state ids. An n-gram's arc targets its own state, unless it
    is of the highest order or ends a text, in which case it shares its suffix's target.
    """
    n_labels = stream.end + 1
    arcs, weights, targets = [], [], []
    failure_weights = [np.zeros(1)]
    failure_targets = [np.full(1, ROOT)]
    # Start from the root: the empty n-gram, which is the history and suffix of every unigram.
    prev_ids = np.zeros_like(stream.labels)
    prev_state_offset = ROOT
    target = np.full(1, ROOT)
    state_offset = ROOT + 1
    probability = (counts[0] + 1) / normalizer
    for size, count in enumerate(counts, 1):
        ngram_ids, positions = stream.numbered(size)
        history = prev_ids[positions - 1]
        suffix = prev_ids[positions]
        label = stream.labels[positions]
        if size > 1:
            history_count = counts[size - 2][history]
            backoff_weight = smoothing.left_over(history_count)
            mle_probability = count / np.maximum(history_count, 1)
            probability = (
                1 - backoff_weight
            ) * mle_probability + backoff_weight * probability[suffix]
        target = target[suffix]
        if size < smoothing.order:
            reachable_ids = np.flatnonzero(
                (count > 0) & ((label != stream.end) | (size == 1))
            )
            target[reachable_ids] = state_offset + reachable_ids
            failure_weights.append(np.log10(smoothing.left_over(count)))
            failure_targets.append(prev_state_offset + suffix)
        is_arc = (count > 0) | (size == 1)
        arcs.append(
            (prev_state_offset + history[is_arc].astype(np.int64)) * n_labels
            + label[is_arc]
        )
        weights.append(np.log10(probability[is_arc]))
        targets.append(target[is_arc].astype(np.int32))
        prev_ids = ngram_ids
        prev_state_offset = state_offset
        state_offset = state_offset + len(count)
    arrays = map(np.concatenate, (weights, targets, failure_weights, failure_targets))
    return Automaton(n_labels, pd.Index(np.concatenate(arcs)), *arrays)


def _count(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all distinct n-grams in the block and their counts in its training texts."""
    stream = _TokenStream(block)
    in_training = block.documents.field("in_training").to_numpy(zero_copy_only=False)
    train_mask = np.append(False, np.repeat(in_training, stream.per_text))
    positions, keys = stream.ngrams(size)
    unique_keys, counts = unique_counts(keys)
    held_out_keys, held_out_counts = unique_counts(keys[~train_mask[positions]])
    counts[np.searchsorted(unique_keys, held_out_keys)] -= held_out_counts
    return unique_keys, counts


def _score_block(
    block: Block,
    counts: list[np.ndarray],
    smoothing: Smoothing,
    train_tokens: int,
    train_words: int,
) -> Columns:
    stream = _TokenStream(block)
    normalizer = train_tokens + train_words + 1
    automaton = _build_automaton(stream, counts, smoothing, normalizer)
    weights, n_backoffs = automaton.traverse(stream.labels, smoothing.order - 1)
    tokens = stream.labels[1:]
    word_counts = counts[0][factorize_hashes(np.append(block.vocabulary, _END_HASH))[1]]
    return {
        **{
            name: block.documents.field(name)
            for name in ("doc_id", "text_hash", "in_training")
        },
        "n_tokens": stream.per_text,
        "n_known": run_sums(word_counts[tokens] > 0, stream.per_text),
        "train_tokens": np.full(len(stream.per_text), train_tokens),
        "unigram_score": run_sums(
            np.log10((word_counts + 1) / normalizer)[tokens], stream.per_text
        ),
        "score": run_sums(weights[1:], stream.per_text),
        "n_backoffs": run_sums(n_backoffs[1:], stream.per_text),
    }
