"""Document quality scoring with k-nearest neighbours in a latent semantic space.

Texts are represented as TF-IDF vectors over ``style_terms``. A truncated SVD of the labelled
examples (Deerwester et al., 1990), computed by subspace iteration on Spark, reduces them to a few
dozen dimensions. The examples' latent vectors are broadcast. Documents are compared with all of
them in blocks, and each document is scored by a similarity-weighted vote of its nearest examples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    run_offsets,
)
from stallwise.llm.frames import (
    Columns,
    discard,
    freeing_shuffles,
    map_batches,
    pieces,
    filter_by_document_key,
    checkpoint_and_cleanup,
    select_texts,
)
from stallwise.llm.style_terms import MAX_TEXTS, N_TERMS, term_counts
from stallwise.operators.columns import require_columns
from stallwise.operators.dedup import first_per_key

THRESHOLD = 0.7

# Limits the broadcast of the examples' latent vectors, at eight bytes per element.
MAX_MODEL_ELEMENTS = 1 << 24

_TEXT_BATCH_BYTES = 2 << 20
_PRODUCTS_PER_BATCH = 1 << 21
_EXAMPLES_PER_TASK = 4096
_POWER_ITERATIONS = 3
_OVERSAMPLING_DIMENSIONS = 16
# Coordinates are rounded to multiples of this step so dot products are exact in any summation
# order. Neither the block size nor a text's position in a block can affect neighbour ranking.
_QUANTIZATION_STEP = 2.0**-24
_SCORES_SCHEMA = """
    doc_id long, text_hash long, score double,
    neighbours array<struct<doc_id: long, quality: double, similarity: double>>"""


@dataclass(frozen=True)
class QualityModel:
    """The latent basis and the projected training examples, sorted by text hash."""

    idf: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    example_ids: np.ndarray
    qualities: np.ndarray
    neighbours: int

    def latent(self, texts: pa.Array) -> np.ndarray:
        """Project texts to unit vectors in the latent space. Texts without words map to zeros."""
        return _project_to_latent(tf_idf(term_counts(texts), self.idf), self.basis)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each vector's nearest examples.

        Ties are broken by lowest index.
        """
        k = min(self.neighbours, len(self.examples))
        indices = np.zeros((len(vectors), k), np.int64)
        cosines = np.zeros((len(vectors), k))
        query_indices = np.flatnonzero(vectors.any(axis=1) & (k > 0))
        block_size = max(_PRODUCTS_PER_BATCH // max(len(self.examples), 1), 1)
        for start in range(0, len(query_indices), block_size):
            block = query_indices[start : start + block_size]
            products = vectors[block] @ self.examples.T
            kth_largest = np.partition(products, -k, axis=1)[:, -k, None]
            rows, cols = np.divmod(
                np.flatnonzero(products >= kth_largest), len(self.examples)
            )
            by_rank = np.lexsort((-products[rows, cols], rows))
            top_k = by_rank[run_offsets(np.bincount(rows))[:-1, None] + np.arange(k)]
            indices[block], cosines[block] = (
                cols[top_k],
                products[rows[top_k], cols[top_k]],
            )
        return indices, cosines


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return ``sqrt(count) * idf``, L2-normalized per row to avoid bias from text length."""
    return _l2_normalize(np.sqrt(counts) * idf)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    dimensions: int = 48,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a quality model from ``labels``, which maps ``doc_id`` to a ``quality`` of 1 or 0.

    At most ``max_examples`` labelled ids are used, sampled by hash. Document frequencies come from
    all of ``docs``. Labels with a null id or value are ignored. Identical texts are deduplicated
    into one example with their mean label, so duplicates get a single vote. The latent space has
    fewer than ``dimensions`` dimensions if the example matrix has lower rank.
    """
    if min(max_examples, dimensions, neighbours) < 1:
        raise InputError("max_examples, dimensions and neighbours must be positive")
    if (max_examples + N_TERMS) * dimensions > MAX_MODEL_ELEMENTS:
        raise InputError(
            f"the model would exceed {MAX_MODEL_ELEMENTS} cells; use fewer examples"
        )
    texts = select_texts(docs)
    idf = _inverse_document_frequencies(texts)
    examples = checkpoint_and_cleanup(
        _vectorize_examples(texts, labels, idf, max_examples)
    )
    basis = _latent_basis(
        examples.coalesce(max_examples // _EXAMPLES_PER_TASK + 1), dimensions
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _limit_batch_rows(batches, MAX_TEXTS):
            latent = _project_to_latent(_to_dense(batch), basis)
            packed = to_binary_array(
                latent.ravel(), np.full(len(latent), basis.shape[1])
            )
            yield dict(zip(batch.column_names, batch.columns)) | {"latent": packed}

    schema = "doc_id long, text_hash long, quality double, latent binary"
    table = map_batches(examples, project, schema).toArrow().sort_by("text_hash")
    discard(examples)
    latent = (
        flatten_bytes(table["latent"])[0]
        .view(float)
        .reshape(table.num_rows, basis.shape[1])
    )
    ids = table["doc_id"].to_numpy()
    qualities = table["quality"].to_numpy()
    return QualityModel(idf, basis, latent, ids, qualities, neighbours)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``score`` (0 to 1) and voting ``neighbours`` for each row.

    The score is the mean label of the nearest examples, weighted by cosine similarity; neighbours
    with non-positive similarity are ignored. It depends only on the text, which is never truncated,
    so identical texts and duplicate rows get the same score. Texts without words, including null
    and empty ones, score 0. Any other text with no votes scores 0.5, which is always the case when
    there are no labelled examples. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_model = cloudpickle.loads(broadcast_model.value)
        for batch in _split_text_batches(batches):
            counts = term_counts(batch["text"])
            indices, cosines = local_model.nearest(
                _project_to_latent(tf_idf(counts, local_model.idf), local_model.basis)
            )
            weights = np.maximum(cosines, 0)
            has_vote = cosines > 0
            weighted_sum = (weights * local_model.qualities[indices]).sum(axis=1)
            default_scores = counts.any(axis=1) / 2
            neighbours = pa.StructArray.from_arrays(
                [
                    local_model.example_ids[indices[has_vote]],
                    local_model.qualities[indices[has_vote]],
                    cosines[has_vote],
                ],
                ["doc_id", "quality", "similarity"],
            )
            yield dict(zip(batch.column_names, batch.columns)) | {
                "score": np.divide(
                    weighted_sum,
                    weights.sum(axis=1),
                    out=default_scores,
                    where=has_vote.any(1),
                ),
                "neighbours": to_list_array(neighbours, has_vote.sum(axis=1)),
            }

    return map_batches(select_texts(docs), score, _SCORES_SCHEMA)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows that score below the threshold, preserving all columns."""
    return filter_by_document_key(
        docs, score_quality(docs, model).filter(F.col("score") < threshold), "anti"
    )


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each term.

    Each task emits one document frequency per term, followed by its total document count.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(N_TERMS + 1, np.int64)
        for batch in _split_text_batches(batches):
            doc_freqs += np.append(
                np.count_nonzero(term_counts(batch["text"]), axis=0), len(batch)
            )
        yield {"term": np.arange(len(doc_freqs)), "holders": doc_freqs}

    partial_counts = map_batches(
        texts.select("text"), count_doc_freqs, "term long, holders long"
    )
    terms, sums = partial_counts.groupBy("term").sum("holders").toArrow().columns
    doc_freqs = np.bincount(terms.to_numpy(), sums.to_numpy(), N_TERMS + 1)
    return np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1


def _vectorize_examples(
    texts: DataFrame, labels: DataFrame, idf: np.ndarray, max_examples: int
) -> DataFrame:
    """Sample and deduplicate the labelled texts, and encode them as sparse TF-IDF vectors."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _split_text_batches(batches):
            vectors = tf_idf(term_counts(batch["text"]), idf)
            nonzero_indices = vectors.nonzero()
            lengths = np.count_nonzero(vectors, axis=1)
            yield dict(zip(batch.column_names, batch.columns)) | {
                "terms": to_binary_array(nonzero_indices[1].astype(np.int16), lengths),
                "weights": to_binary_array(
                    vectors[nonzero_indices].astype(np.float32), lengths
                ),
            }

    binary_labels = require_columns(
        labels, ["doc_id", "quality"], "the labels"
    ).selectExpr("bigint(doc_id) AS doc_id", "int(int(quality) > 0) AS quality")
    mean_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    )
    sampled_labels = F.broadcast(
        mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled = texts.join(sampled_labels, "doc_id")
    deduplicated = first_per_key(
        labelled, ["text_hash"], ["doc_id"], mean=F.avg("quality")
    )
    schema = "doc_id long, text_hash long, quality double, terms binary, weights binary"
    return map_batches(
        deduplicated.withColumn("quality", F.col("mean")), vectorize, schema
    )


def _latent_basis(examples: DataFrame, dimensions: int) -> np.ndarray:
    """Return the examples' leading right singular vectors as columns (Halko et al., 2011)."""
    sketch = np.random.default_rng(0).standard_normal(
        (N_TERMS, dimensions + _OVERSAMPLING_DIMENSIONS)
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(sketch).Q
        sketch = _multiply_gram_matrix(examples, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    top_components = np.flatnonzero(eigenvalues > 1e-9)[::-1][:dimensions]
    return np.linalg.qr(sketch @ eigenvectors[:, top_components]).Q


def _multiply_gram_matrix(examples: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X @ basis`` without collecting the example matrix ``X`` to the driver."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        product = np.zeros(basis.shape)
        for vectors in map(_to_dense, _limit_batch_rows(batches, MAX_TEXTS)):
            product += vectors.T @ (vectors @ basis)
        yield {"cell": np.flatnonzero(product), "part": product[product != 0]}

    partial_products = map_batches(examples, multiply, "cell int, part double")
    with freeing_shuffles(examples.sparkSession):
        flat_indices, sums = (
            partial_products.groupBy("cell").sum("part").toArrow().columns
        )
    return np.bincount(flat_indices.to_numpy(), sums.to_numpy(), basis.size).reshape(
        basis.shape
    )


def _to_dense(rows: pa.RecordBatch) -> np.ndarray:
    (terms, n_bytes), (weights, _) = flatten_bytes(rows["terms"]), flatten_bytes(
        rows["weights"]
    )
    vectors = np.zeros((len(rows), N_TERMS))
    row_indices = np.repeat(np.arange(len(rows)), n_bytes // 2)
    vectors[row_indices, terms.view(np.int16)] = weights.view(np.float32)
    return vectors


def _project_to_latent(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return (
        np.rint(_l2_normalize(vectors @ basis) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 1e-9, norms, np.inf)[:, None]


def _split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _limit_batch_rows(pieces(batches, _TEXT_BATCH_BYTES), MAX_TEXTS)


def _limit_batch_rows(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, rows) for start in range(0, batch.num_rows, rows)
        )
