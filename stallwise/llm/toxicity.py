"""Toxicity scoring with a k-nearest-neighbours classifier.

Texts are represented as TF-IDF vectors over all their words, with discriminative terms boosted
(see ``toxic_terms``). The nearest labelled examples by exact cosine similarity cast a
similarity-weighted vote. The neighbours and discriminative words are returned to explain the score.

The boost is selected by cross-validation: each fold is scored against the other folds, using
discriminative terms selected from those folds only. The same out-of-fold votes are used to fit the
logistic calibration that converts a vote into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.llm.arrays import (
    to_list_array,
    run_offsets,
    run_indices,
    run_sums,
    unique_counts,
)
from stallwise.llm.block_max import BlockMaxIndex, SparseVectors
from stallwise.llm.frames import (
    Columns,
    arrow_schema,
    discard,
    freeing_shuffles,
    map_batches,
    pieces,
    release_memory,
    checkpoint_and_cleanup,
    text_slices,
    select_texts,
    text_or_empty,
)
from stallwise.llm.toxic_terms import (
    FOLDS,
    TEXT_BATCH_BYTES,
    Vocabulary,
    count_by_label,
    select_discriminative_terms,
    term_counts,
    extract_words,
)
from stallwise.llm.words import shingle_hashes
from stallwise.operators.dedup import first_per_key, union_all

THRESHOLD = 0.7
BOOSTS = (0.75, 1.5, 3.0, 6.0)
MAX_POSTINGS = 10_000_000

_FAMILY_WORDS = 5
_NEWTON_STEPS = 50
_PREDICTION_SCHEMA = """
    score double, vote double, words array<string>,
    neighbours array<struct<doc_id: long, toxic: boolean, similarity: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model of example term ``counts`` and labels, bounded in size by ``max_examples``.

    ``idf`` has one extra entry for out-of-vocabulary words. They appear in no example, so they
    affect only the norm of a text's vector, not its neighbours or score.
    """

    vocabulary: Vocabulary
    idf: np.ndarray
    log_odds: np.ndarray
    counts: SparseVectors
    example_ids: np.ndarray
    is_toxic: np.ndarray
    neighbours: int
    boost: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def verdict(self, spark: SparkSession, text: Column) -> Column:
        """Score a non-null text as a struct of ``score``, ``vote``, ``words``, ``neighbours``."""
        model_bc = spark.sparkContext.broadcast(cloudpickle.dumps(replace(self)))
        output_schema = arrow_schema(_PREDICTION_SCHEMA)

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = cloudpickle.loads(model_bc.value)
            for texts in batches:
                release_memory()
                predictions = [
                    model._judge(texts[row_slice])
                    for row_slice in text_slices(texts, TEXT_BATCH_BYTES)
                ]
                tables = [pa.table(columns, output_schema) for columns in predictions]
                yield pa.concat_tables(tables).to_struct_array().combine_chunks()
            del model
            release_memory()

        return F.arrow_udf(predict, _PREDICTION_SCHEMA)(text)

    def vectors(self, counts: SparseVectors) -> SparseVectors:
        """Build L2-normalized vectors, then drop out-of-vocabulary words.

        Word weight is ``(1 + ln count) * idf * (1 + boost * log_odds)``; stems omit the last 1.
        """
        term_weights = self._term_weights[
            np.minimum(counts.terms, len(self.vocabulary))
        ]
        weights = (1 + np.log(counts.weights)) * term_weights
        weights /= np.repeat(
            np.sqrt(run_sums(weights**2, counts.lengths)), counts.lengths
        )
        mask = (counts.terms < len(self.vocabulary)) & (term_weights > 0)
        return SparseVectors(
            counts.terms[mask], weights[mask], run_sums(mask, counts.lengths)
        )

    def nearest(self, counts: SparseVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's neighbour indices (-1 if missing) and cosine similarities."""
        return self._index.search(self.vectors(counts), self.neighbours)

    def votes(self, indices: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted toxic fraction of neighbours, or 0 with no neighbours."""
        toxic_weight = (similarities * np.append(self.is_toxic, False)[indices]).sum(
            axis=1
        )
        total_weight = similarities.sum(axis=1)
        return np.divide(
            toxic_weight,
            total_weight,
            out=np.zeros(len(indices)),
            where=total_weight > 0,
        )

    def with_examples(self, indices: np.ndarray) -> ToxicityModel:
        """Return a copy of the model with only the examples at ``indices``, in that order."""
        subset = {
            "example_ids": self.example_ids[indices],
            "is_toxic": self.is_toxic[indices],
        }
        return replace(self, counts=self.counts.take(indices), **subset)

    @cached_property
    def _term_weights(self) -> np.ndarray:
        is_word = np.arange(len(self.vocabulary)) < len(self.vocabulary.words)
        return self.idf * np.append(
            is_word + self.boost * self.log_odds.astype(float), 1
        )

    @cached_property
    def _index(self) -> BlockMaxIndex:
        return BlockMaxIndex.of(self.counts, len(self.vocabulary), weigh=self.vectors)

    def _judge(self, texts: pa.Array) -> Columns:
        words = extract_words(texts)
        word_indices, term_ids = self.vocabulary.terms_in(words)
        indices, similarities = self.nearest(term_counts(words, word_indices, term_ids))
        votes = self.votes(indices, similarities)
        is_valid = indices >= 0
        valid_indices = indices[is_valid]
        neighbours = pa.StructArray.from_arrays(
            [
                self.example_ids[valid_indices],
                self.is_toxic[valid_indices],
                similarities[is_valid],
            ],
            ["doc_id", "toxic", "similarity"],
        )
        toxic_word_indices, _ = unique_counts(
            word_indices[
                np.append(self.log_odds > 0, False).take(term_ids, mode="clip")
            ]
        )
        counts_per_text = np.diff(
            np.searchsorted(toxic_word_indices, run_offsets(words.per_text))
        )
        return {
            "score": _logistic(self.slope * votes + self.intercept),
            "vote": votes,
            "words": to_list_array(
                words.spelled(toxic_word_indices).cast(pa.string()), counts_per_text
            ),
            "neighbours": to_list_array(neighbours, is_valid.sum(axis=1)),
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    neighbours: int = 15,
    boosts: Sequence[float] = BOOSTS,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks by ``doc_id`` as ``toxic`` (1) or not (0).

    Up to ``max_examples`` labelled ids are sampled by hash, with classes as balanced as possible;
    scores are calibrated to the class distribution of all labels. Near-duplicates count once.
    Document frequencies are computed over all of ``docs``. Labels with a null id or value are
    ignored, and an id with conflicting labels is treated as toxic. If either class is missing,
    every text gets the same score: the smoothed toxic fraction, which is 0.5 with no examples.
    """
    if min(max_examples, neighbours, len(boosts)) < 1 or min(boosts) < 0:
        raise InputError(
            "give a positive max_examples and neighbours, and boosts of 0 or more"
        )
    texts = select_texts(docs)
    sampled_labels, clean_weight = _sample_labels(labels, max_examples)
    examples = _deduplicate_examples(texts, sampled_labels)
    counts_by_label = count_by_label(examples)
    if (
        counts_by_label.filter("is_word").agg(F.sum("all")).first()[0] or 0
    ) > MAX_POSTINGS:
        raise InputError(
            f"the index would exceed {MAX_POSTINGS} postings; use fewer examples"
        )
    fold_sizes = np.zeros((2, FOLDS), np.int64)
    for toxic, fold, size in examples.groupBy("toxic", "fold").count().collect():
        fold_sizes[int(toxic), fold] = size
    vocabulary, log_odds = select_discriminative_terms(
        counts_by_label, fold_sizes[1], fold_sizes[0], clean_weight
    )

    rows, counts = _collect_example_counts(examples, vocabulary)
    discard(counts_by_label)
    discard(examples)
    ids, is_toxic, folds = (
        rows[name].to_numpy() for name in ("doc_id", "toxic", "fold")
    )
    idf = _inverse_document_frequencies(texts, vocabulary)
    model = ToxicityModel(
        vocabulary, idf, log_odds[-1], counts, ids, is_toxic.astype(bool), neighbours
    )
    order = _order_by_similarity(model)
    model = model.with_examples(order)
    votes = _cross_validate_votes(
        docs.sparkSession, model, folds[order], log_odds, boosts
    )
    return _calibrate_model(model, dict(zip(boosts, votes)), clean_weight)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``score`` (0 to 1), ``vote`` and an explanation per row.

    ``words`` lists the text's discriminative words and ``neighbours`` its nearest examples. Scores
    depend only on the full, untruncated text, so identical texts score the same. A text that shares
    no word with any example, such as a null or empty one, has no neighbours and a vote of 0.
    Similarity ties are broken by the model's fixed example order. No shuffle is required.
    """
    prediction = model.verdict(docs.sparkSession, F.col("text"))
    return (
        select_texts(docs)
        .withColumn("verdict", prediction)
        .select("doc_id", "text_hash", "verdict.*")
    )


def filter_toxic_docs(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(
        model.verdict(docs.sparkSession, text_or_empty())["score"] < threshold
    )


def _sample_labels(labels: DataFrame, max_examples: int) -> tuple[DataFrame, float]:
    """Return up to ``max_examples`` labelled ids and the clean-to-toxic sampling weight ratio."""
    valid_df = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    deduped_df = valid_df.groupBy("doc_id").agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    total_toxic, total_clean = deduped_df.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    n_toxic = min(total_toxic, max(max_examples // 2, max_examples - total_clean))
    n_clean = min(total_clean, max_examples - n_toxic)
    samples = [
        deduped_df.filter(condition)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(count)
        for condition, count in (("toxic", n_toxic), ("NOT toxic", n_clean))
    ]
    return union_all(samples), (
        total_clean * n_toxic / (n_clean * total_toxic) if n_toxic * n_clean else 1.0
    )


def _deduplicate_examples(texts: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Keep one text per label and ``family``, the MinHash of the text's shingles."""

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in pieces(batches, TEXT_BATCH_BYTES):
            words = extract_words(batch["text"])
            shingles, shingle_counts = shingle_hashes(
                words.hashes(), words.per_text, _FAMILY_WORDS
            )
            minhashes = np.full(batch.num_rows, np.iinfo(np.int64).max)
            np.minimum.at(
                minhashes, run_indices(shingle_counts), shingles.view(np.int64)
            )
            yield dict(zip(batch.column_names, batch.columns)) | {"family": minhashes}

    schema = "doc_id long, text_hash long, text string, toxic boolean, family long"
    labelled_df = map_batches(
        texts.join(F.broadcast(sampled_labels), "doc_id"), add_minhash, schema
    )
    deduped_df = first_per_key(
        labelled_df, ["family", "toxic"], ["text_hash", "doc_id"]
    )
    return checkpoint_and_cleanup(
        deduped_df.withColumn("fold", F.pmod("family", F.lit(FOLDS)))
    )


def _vectorize_texts(texts: pa.Array, vocabulary: Vocabulary) -> SparseVectors:
    words = extract_words(texts)
    return term_counts(words, *vocabulary.terms_in(words))


def _inverse_document_frequencies(
    texts: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Compute smoothed IDF, using a document frequency of 1 for out-of-vocabulary words.

    Each task emits one partial count per term it saw, followed by its document count.
    """
    vocab_bc = texts.sparkSession.sparkContext.broadcast(
        (vocabulary.words, vocabulary.stems)
    )
    n_terms = len(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_vocab = Vocabulary(*vocab_bc.value)
        doc_freqs = np.zeros(n_terms + 1, np.int64)
        for batch in pieces(batches, TEXT_BATCH_BYTES):
            terms = _vectorize_texts(batch["text"], local_vocab).terms
            doc_freqs += np.append(
                np.bincount(terms, minlength=n_terms)[:n_terms], batch.num_rows
            )
        yield {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}

    counts_df = map_batches(
        texts.select("text"), count_partition, "term int, holders long"
    )
    with freeing_shuffles(texts.sparkSession):
        terms, sums = counts_df.groupBy("term").sum("holders").toArrow().columns
    doc_freqs = np.bincount(terms.to_numpy(), sums.to_numpy(), n_terms + 1)
    return np.log((1 + doc_freqs[-1]) / (1 + np.append(doc_freqs[:-1], 1))) + 1


def _collect_example_counts(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[pa.Table, SparseVectors]:
    """Collect examples and their term counts, sorted by text hash and label for determinism."""
    vocab_bc = examples.sparkSession.sparkContext.broadcast(
        (vocabulary.words, vocabulary.stems)
    )

    def vectorize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_vocab = Vocabulary(*vocab_bc.value)
        for batch in pieces(batches, TEXT_BATCH_BYTES):
            counts = _vectorize_texts(batch["text"], local_vocab)
            yield dict(zip(batch.column_names, batch.columns)) | {
                "terms": to_list_array(counts.terms, counts.lengths),
                "counts": to_list_array(counts.weights, counts.lengths),
            }

    base_schema = "doc_id long, text_hash long, toxic boolean, fold long"
    counts_df = map_batches(
        examples,
        vectorize_partition,
        f"{base_schema}, terms array<int>, counts array<int>",
    )
    rows = counts_df.toArrow().sort_by(
        [("text_hash", "ascending"), ("toxic", "ascending")]
    )
    terms, counts = (rows[name].combine_chunks() for name in ("terms", "counts"))
    flat_columns = (terms.flatten(), counts.flatten(), terms.value_lengths())
    return rows, SparseVectors(*(column.to_numpy() for column in flat_columns))


def _order_by_similarity(model: ToxicityModel) -> np.ndarray:
    """Order examples by a discriminative term, then by most frequent word (a language proxy)."""
    terms = model.counts.terms
    example_indices = run_indices(model.counts.lengths)
    sort_keys = np.full((2, len(model.example_ids)), -1)
    np.maximum.at(
        sort_keys[0],
        example_indices,
        model.counts.weights.astype(np.int64) << 32 | terms,
    )
    np.maximum.at(
        sort_keys[1],
        example_indices,
        np.where(model.log_odds[terms], terms, -1).astype(np.int64),
    )
    return np.lexsort(sort_keys & (1 << 32) - 1)


def _cross_validate_votes(
    spark: SparkSession,
    model: ToxicityModel,
    folds: np.ndarray,
    log_odds: np.ndarray,
    boosts: Sequence[float],
) -> np.ndarray:
    """Return the out-of-fold vote of every example for each boost."""
    state_bc = spark.sparkContext.broadcast(cloudpickle.dumps((model, folds, log_odds)))

    def run_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        full_model, fold_ids, fold_log_odds = cloudpickle.loads(state_bc.value)
        for trial in (
            trial_id for batch in batches for trial_id in batch["id"].to_pylist()
        ):
            boost_index, fold = divmod(trial, FOLDS)
            held_out = np.flatnonzero(fold_ids == fold)
            train_model = full_model.with_examples(np.flatnonzero(fold_ids != fold))
            trial_model = replace(
                train_model, log_odds=fold_log_odds[fold], boost=boosts[boost_index]
            )
            votes = trial_model.votes(
                *trial_model.nearest(full_model.counts.take(held_out))
            )
            yield {"cell": boost_index * len(fold_ids) + held_out, "vote": votes}
            del train_model, trial_model
            release_memory()

    trials = spark.range(len(boosts) * FOLDS, numPartitions=len(boosts) * FOLDS)
    votes = (
        map_batches(trials, run_trials, "cell long, vote double")
        .toArrow()
        .sort_by("cell")["vote"]
    )
    state_bc.destroy()
    return votes.to_numpy().reshape(len(boosts), len(folds))


def _calibrate_model(
    model: ToxicityModel, votes_by_boost: dict[float, np.ndarray], clean_weight: float
) -> ToxicityModel:
    """Fit Platt scaling to each boost's votes and return the model with the lowest log loss."""
    weights = np.where(model.is_toxic, 1, clean_weight)
    n_toxic = model.is_toxic.sum()
    n_clean = weights[~model.is_toxic].sum()
    targets = np.where(model.is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    best_model = replace(model, intercept=np.log((n_toxic + 1) / (n_clean + 1)))
    best_loss = np.inf
    for boost, votes in votes_by_boost.items() if n_toxic * n_clean else ():
        features = np.stack([votes, np.ones(len(votes))], axis=1)
        coef = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            scores = _logistic(features @ coef)
            hessian = features.T @ (
                features * (weights * scores * (1 - scores))[:, None]
            )
            gradient = features.T @ (weights * (scores - targets))
            coef -= np.linalg.solve(hessian + 0.01 * np.eye(2), gradient)
        loss = weights @ (
            np.logaddexp(0, features @ coef) - targets * (features @ coef)
        )
        if coef[0] > 0 and loss < best_loss:
            best_model = replace(model, boost=boost, slope=coef[0], intercept=coef[1])
            best_loss = loss
    return best_model


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
