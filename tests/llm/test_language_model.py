"""Tests that the n-gram automaton's probabilities match the smoothing formula."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stallwise.llm.language_model import Smoothing, score_texts
from stallwise.llm.queries import language_model_scores
from tests.comparing import assert_same_rows
from tests.llm.corpora import corpus, edge_case_rows, generate_text, split_on_whitespace

END = " "


class ReferenceLanguageModel:
    """Interpolated n-gram model implemented directly from its definition."""

    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.counts = Counter()
        self.histories = Counter()
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(len(ngram)):
                self.counts[ngram[start:]] += 1
                self.histories[ngram[start:-1]] += 1
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text):
        tokens = (END, *split_on_whitespace(text), END)
        order = self.smoothing.order
        return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]

    def probability(self, ngram):
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (history_count + len(self.words) + 1)
        prior_mass = (
            self.smoothing.strength * max(history_count, 1) ** self.smoothing.growth
        )
        return (self.counts[ngram] + prior_mass * self.probability(ngram[1:])) / (
            history_count + prior_mass
        )

    def scores(self, text):
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.histories[()],
            math.fsum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def test_reference_probabilities_sum_to_one():
    model = ReferenceLanguageModel(
        [generate_text(n, 30, 8) for n in range(9)], Smoothing()
    )
    for history in [(), (END,), ("w1", "w1"), ("new", "w2"), ("w2", "new")]:
        total = sum(
            model.probability((*history, word)) for word in [*model.words, "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_across_blocks_and_lanes(spark, order):
    rows = [
        *((n, generate_text(n, n * 9 % 400, 40 + n)) for n in range(60)),
        *edge_case_rows(),
    ]
    smoothing = Smoothing(order, strength=2)
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if doc_id and doc_id % 3], smoothing
    )
    scored = score_texts(
        corpus(spark, rows), F.expr("doc_id % 3 <> 0"), smoothing, 9000
    )
    actual = scored.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score", "score"
    )
    assert_same_rows(actual, [(doc_id, *model.scores(text)) for doc_id, text in rows])


def test_handles_empty_training_set_and_empty_corpus(spark):
    untrained = score_texts(
        corpus(spark, [(1, "a b")]), F.lit(False), Smoothing(2)
    ).first()
    assert (untrained.n_known, untrained.score, untrained.perplexity) == (0, 0, 1)
    assert score_texts(corpus(spark, []), F.lit(True), Smoothing(2)).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_texts(spark, samples):
    held_out = language_model_scores(spark, str(samples / "sf0.01")).filter("held_out")
    assert held_out.selectExpr("avg(int(score > base_score))").first()[0] > 0.9
