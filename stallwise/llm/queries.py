"""Built-in queries that run each operator with default settings on a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.llm import quality
from stallwise.llm.clustering import cluster_vectors
from stallwise.llm.collocations import mine_collocations
from stallwise.llm.decontamination import measure_contamination, find_passages
from stallwise.llm.jaccard_join import JaccardJoin
from stallwise.llm.language_model import score_texts
from stallwise.llm.line_dedup import drop_repeated_lines
from stallwise.llm.mixing import mix_sources
from stallwise.llm.personal_data import KINDS, find_personal_data
from stallwise.llm.phrase_index import build_index
from stallwise.llm.token_files import read_tokens, write_tokens
from stallwise.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from stallwise.operators.partitions import repartition_small_scan
from stallwise.workspace import new_folder_path

TOKENIZER_FILE = "byte_bpe_50k.json"

# Folds held out from training, as (fold index, number of folds).
HELD_OUT_TEXTS = (2, 7)
HELD_OUT_LABELS = (1, 3)
HELD_OUT_QUALITY = (2, 4)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return repartition_small_scan(table(spark, folder, "documents"), "doc_id")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(doc_id) % n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the third held out to evaluate the toxicity scores."""
    return table(spark, folder, "labels").filter(~in_fold(*HELD_OUT_LABELS))


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and hash each document's plain PII spans, and list all spans, obfuscated or not."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    detections = find_personal_data(documents(spark, folder), masked=False)
    return detections.withColumn(
        "plain", F.expr("filter(spans, s -> NOT s.disguised)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "bigint(size(spans) - size(plain)) AS n_disguised",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus to rebalance its sources at the same token count; one row per sample."""
    samples = mix_sources(documents(spark, folder))
    return samples.select(
        "document.doc_id", "document.source", *samples.drop("document").columns
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    return score_texts(documents(spark, folder), ~in_fold(*HELD_OUT_TEXTS)).selectExpr(
        "doc_id",
        "NOT in_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
        "n_backoffs",
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    output_path = new_folder_path(spark, "tokens")
    write_tokens(
        table(spark, folder, "documents"), output_path, default_tokenizer_path()
    )
    return read_tokens(spark, output_path, with_ids=False)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that appear in ten or more documents, and hash each document's remaining text."""
    return drop_repeated_lines(documents(spark, folder)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items match."""
    index = build_index(documents(spark, folder))
    return measure_contamination(
        index, find_passages(index, table(spark, folder, "benchmark"))
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin(documents(spark, folder)).components().drop("text_hash")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity by its nearest labelled examples, with supporting evidence."""
    docs = documents(spark, folder)
    return score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, folder))
    ).select(
        "doc_id",
        in_fold(*HELD_OUT_LABELS).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "words",
        "neighbours",
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words with at least 100 occurrences."""
    return mine_collocations(documents(spark, folder)).selectExpr(
        "lang",
        "rank",
        "phrase",
        "occurrences AS a",
        "`left` AS l",
        "`right` AS r",
        "n",
        "score",
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every embedding to one of 16 clusters, with per-cluster inertia and centroid hash."""
    clustering = cluster_vectors(table(spark, folder, "embeddings"))
    centroids = clustering.centroids.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        f"{clustering.inertia}L AS inertia",
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    return clustering.members.join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", "distance", *centroids.drop("cluster").columns
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a k-NN model fitted on three quarters of the labels."""
    docs = documents(spark, folder)
    labels = table(spark, folder, "labels").filter(~in_fold(*HELD_OUT_QUALITY))
    return quality.score_quality(docs, quality.fit_quality(docs, labels)).select(
        "doc_id",
        in_fold(*HELD_OUT_QUALITY).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
        "neighbours",
    )
