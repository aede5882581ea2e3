"""Tests for k-NN quality scores against brute force and held-out labels. Junk text is synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stallwise.llm import queries
from stallwise.llm.quality import drop_low_quality, fit_quality, score_quality, tf_idf
from stallwise.llm.style_terms import term_counts
from stallwise.operators.small import create_local_dataframe
from tests.llm.corpora import corpus, edge_case_rows, generate_text


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int").withColumn(
        "text", F.lit("extra")
    )


def generate_document(doc_id):
    """Generate clean text for even IDs and one of three kinds of low-quality text for odd IDs."""
    text = generate_text(doc_id, 30 + doc_id % 90)
    low_quality_texts = {
        1: text.upper().replace(" ", "!! "),
        3: text.replace(" ", " | "),
        5: f"w{doc_id} " * 60,
    }
    return low_quality_texts.get(doc_id % 6, text)


def test_scores_match_brute_force_knn_in_truncated_svd_space(spark):
    rows = [(n, generate_document(n)) for n in range(240)] + edge_case_rows()
    label_rows = [
        *((n, 1 - n % 2) for n in range(180)),
        (181, None),
        (None, 1),
        (777, 0),
    ]
    docs = corpus(spark, rows)
    model = fit_quality(docs, labels(spark, label_rows), dimensions=4, neighbours=5)

    counts = term_counts(pa.array([text or "" for _, text in rows]))
    assert model.idf == pytest.approx(
        np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))) + 1
    )
    vectors = tf_idf(counts, model.idf)
    singular_values = np.linalg.svd(vectors[:180], compute_uv=False)[:4]
    assert np.linalg.norm(vectors[:180] @ model.basis, axis=0) == pytest.approx(
        singular_values, 0.01
    )

    latent = vectors @ model.basis
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-30)
    scored = score_quality(docs, model).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    for row, vector in zip(scored, latent):
        similarities = np.array([vector @ example for example in latent[:180]])
        top_similarities = np.sort(similarities[similarities > 0])[::-1][:5]
        neighbour_ids = [neighbour.doc_id for neighbour in row.neighbours]
        assert similarities[neighbour_ids] == pytest.approx(top_similarities, abs=1e-6)
        positive_weight = sum(similarities[n] for n in neighbour_ids if n % 2 == 0)
        assert row.score == pytest.approx(
            positive_weight / top_similarities.sum() if neighbour_ids else 0, abs=1e-6
        )
    assert [round(row.score) for row in scored[180:240]] == [1, 0] * 30
    filtered_docs = drop_low_quality(docs.filter("doc_id BETWEEN 180 AND 239"), model)
    assert filtered_docs.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_docs.collect()) == list(
        range(180, 240, 2)
    )


def test_training_examples_are_deduplicated_and_capped(spark):
    rows = [(n, generate_text(0, 50)) for n in range(40)] + [
        (n, generate_text(n, 50)) for n in range(40, 60)
    ]
    docs = corpus(spark, rows)
    quality_labels = labels(spark, [(n, int(n >= 10)) for n in range(60)])
    model = fit_quality(docs, quality_labels)
    assert sorted(zip(model.example_ids, model.qualities))[:2] == [(0, 0.75), (40, 1)]
    assert (
        score_quality(docs.filter("doc_id < 40"), model)
        .select("score")
        .distinct()
        .count()
        == 1
    )
    assert 0 < len(fit_quality(docs, quality_labels, max_examples=5).examples) <= 5


@pytest.mark.parametrize("rows", [[], edge_case_rows()])
def test_non_blank_texts_score_one_half_without_labels(spark, rows):
    docs = corpus(spark, rows)
    scored = score_quality(docs, fit_quality(docs, labels(spark, []))).collect()
    assert [row.score for row in scored] == [
        bool((text or "").split()) / 2 for _, text in rows
    ]


def test_predicts_held_out_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    true_labels = queries.table(spark, data_dir, "labels")
    predictions = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(true_labels, "doc_id")
    )
    positive_rate_by_label = dict(
        predictions.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.98 and positive_rate_by_label[0] < 0.08
