"""Tests for nearest-neighbour toxicity scoring. The insults are made-up words."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stallwise.llm import block_max, queries
from stallwise.llm.block_max import BlockMaxIndex, SparseVectors
from stallwise.llm.toxic_terms import STEM_BYTES, extract_words
from stallwise.llm.toxicity import filter_toxic_docs, fit_toxicity, score_toxicity
from stallwise.operators.small import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import corpus, edge_case_rows, generate_text


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


def to_sparse(dense):
    return SparseVectors(dense.nonzero()[1], dense[dense > 0], (dense > 0).sum(axis=1))


def test_block_max_search_matches_full_scan_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(8)
    dense = rng.integers(1, 3, (2300, 40)) * (rng.random((2300, 40)) < 0.05)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    examples = dense[:2000][np.argsort(dense[:2000].argmax(axis=1))]
    query_vectors = dense[2000:]
    query_counts = []
    original_scores = block_max._Block.scores

    def scores_spy(block, query_batch):
        query_counts.append(len(query_batch.lengths))
        return original_scores(block, query_batch)

    monkeypatch.setattr(block_max._Block, "scores", scores_spy)
    index = BlockMaxIndex.of(to_sparse(examples), 40, block_vectors=64)
    actual_indices, scores = index.search(to_sparse(query_vectors), 7)

    dot_products = (query_vectors @ examples.T).round(9)
    top_indices = np.argsort(-dot_products, axis=1, kind="stable")[:, :7]
    assert np.array_equal(scores, np.take_along_axis(dot_products, top_indices, 1))
    assert np.array_equal(actual_indices, np.where(scores > 0, top_indices, -1))
    assert sum(query_counts) < len(query_vectors) * len(index.blocks) / 2


def reference_term_counts(text):
    words = [
        word.encode()
        for word in re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    ]
    stems = [
        ("stem", word[:size])
        for word in words
        for size in STEM_BYTES
        if len(word) > size
    ]
    return Counter([*(("word", word) for word in words), *stems])


def test_neighbours_and_votes_match_brute_force_search(spark):
    insults = ["grobnak", "grobnakish snarfle", "snarfle snarfle"]
    rows = [
        (n, f"{generate_text(n, 20 + n % 70, 900)} {insults[n % 3] * (n % 7 < 2)}")
        for n in range(900)
    ]
    label_by_id = {n: int(n % 7 < 2) ^ (n % 50 == 0) for n in range(700)}
    docs = corpus(spark, rows := rows + edge_case_rows())
    model = fit_toxicity(docs, labels(spark, label_by_id.items()), neighbours=5)

    term_counts = [reference_term_counts(text) for _, text in rows]
    doc_freqs = Counter(term for tf in term_counts for term in tf)
    clean_freqs, toxic_freqs = (
        Counter(
            term
            for n in model.example_ids
            if label_by_id[n] == label
            for term in term_counts[n]
        )
        for label in (0, 1)
    )
    toxic_hashes = set(
        np.append(model.vocabulary.words, model.vocabulary.stems)[model.log_odds > 0]
    )

    def compute_weight(kind, term_bytes):
        term = (kind, term_bytes)
        word = extract_words(pa.array([term_bytes.decode(errors="ignore")]))
        hashes = word.hashes() if kind == "word" else ~word.stem_hashes(np.arange(1), 8)
        log_odds = math.log((toxic_freqs[term] + 0.5) / (clean_freqs[term] + 0.5)) * (
            hashes[0] in toxic_hashes
        )
        doc_freq = doc_freqs[term] if toxic_freqs[term] + clean_freqs[term] else 1
        idf = math.log((1 + len(rows)) / (1 + doc_freq)) + 1
        return idf * ((kind == "word") + model.boost * log_odds)

    weights = {term: compute_weight(*term) for term in doc_freqs}
    dense = np.array(
        [
            [tf[t] and (1 + math.log(tf[t])) * weights[t] for t in weights]
            for tf in term_counts
        ]
    )
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-30)
    scored = score_toxicity(docs, model).collect()
    for row, cosines in zip(scored, dense @ dense.T, strict=True):
        top_cosines = [
            cosine
            for cosine in sorted(cosines[model.example_ids])[::-1][:5]
            if cosine > 0
        ]
        neighbour_ids = [neighbour.doc_id for neighbour in row.neighbours]
        assert cosines[neighbour_ids] == pytest.approx(top_cosines, abs=1e-6)
        assert [neighbour.similarity for neighbour in row.neighbours] == pytest.approx(
            top_cosines, abs=1e-6
        )
        toxic_weight = sum(cosines[n] * label_by_id[n] for n in neighbour_ids)
        assert row.vote == pytest.approx(
            toxic_weight / sum(top_cosines) if top_cosines else 0, abs=1e-5
        )
    assert (
        len(model.example_ids) > 650
        and len({str(row.neighbours) for row in scored}) > 900
    )
    assert score_toxicity(corpus(spark, []), model).isEmpty()


def test_learns_toxic_words_and_stems_and_reports_evidence(spark):
    insults = ["Grobnak", "snarfle", "zugzugish", "zugzuger"]
    rows = [
        (n, f"{generate_text(n, 80, 300)} {insults[n % 4] if n % 5 == 0 else ''}")
        for n in range(300)
    ]
    label_rows = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
    ]
    model = fit_toxicity(
        corpus(spark, rows + edge_case_rows()),
        labels(spark, label_rows),
        max_examples=250,
    )

    unseen_rows = [
        (500, f"{generate_text(500, 20_000, 300)} GROBNAK!"),
        (501, "zugzugling"),
        (502, "zugzugling"),
    ]
    docs = corpus(spark, unseen_rows + edge_case_rows())
    scored = {row.doc_id: row for row in score_toxicity(docs, model).collect()}
    assert (
        scored[500].words == ["grobnak"]
        and scored[501].score == scored[502].score > 0.9
    )
    assert all(
        neighbour.toxic and neighbour.doc_id % 20 == 0
        for neighbour in scored[500].neighbours[:8]
    )
    assert (
        scored[9001].words == [] and 0 < scored[9001].score == scored[9002].score < 0.1
    )
    assert_same_rows(
        filter_toxic_docs(docs, model), collect_rows(corpus(spark, edge_case_rows()))
    )


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 1 / 2), ([(9005, 0), (9002, 0)], 1 / 4)]
)
def test_scores_are_constant_without_examples_of_both_classes(spark, marks, expected):
    docs = corpus(spark, edge_case_rows())
    scores = score_toxicity(docs, fit_toxicity(docs, labels(spark, marks))).select(
        "score"
    )
    assert [row.score for row in scores.collect()] == pytest.approx(
        [expected] * len(edge_case_rows())
    )


def test_predicts_held_out_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels_df = queries.table(spark, data_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall, precision, mean_squared_error = predictions_df.agg(
        F.expr("avg(predicted) FILTER (WHERE toxic = 1)"),
        F.expr("avg(toxic) FILTER (WHERE predicted = 1)"),
        F.expr("avg(pow(score - toxic, 2))"),
    ).first()
    assert recall > 0.9 and precision > 0.98 and mean_squared_error < 0.01
