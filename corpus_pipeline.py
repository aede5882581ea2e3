"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory, which also
contains ``labels`` and ``benchmark``. All stages except the last preserve the input columns. Every
stage treats null text as an empty string, processes long texts without truncation, and returns an
empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.decontamination import drop_contaminated
from stallwise.llm.frames import freeing_shuffles
from stallwise.llm.jaccard_join import drop_near_duplicates
from stallwise.llm.mixing import mix_sources
from stallwise.llm.queries import documents, default_tokenizer_path, table
from stallwise.llm.token_files import read_tokens, write_tokens
from stallwise.llm.toxicity import filter_toxic_docs, fit_toxicity
from stallwise.sinks.commits import (
    SUCCESS_MARKER_OPTIONS,
    list_completed_commits,
    next_commit_folder,
)
from stallwise.workspace import new_folder_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.7 or higher. Keep all rows if there are no labels."""
    return filter_toxic_docs(docs, fit_toxicity(docs, table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Documents match at a Jaccard similarity threshold of 0.8 over five-word shingles. Null ids sort
    last, duplicate rows are kept once, and texts without words never match.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Rows are keyed by id and text, so a clean row is kept even if it shares a dropped row's id.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance the sources at the same token count. A row sampled twice appears twice.

    Null is treated as a source of its own.
    """
    return mix_sources(docs).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files. Return row metadata and the folder."""
    folder = new_folder_path(spark, "tokens")
    write_tokens(docs, folder, default_tokenizer_path())
    return read_tokens(spark, folder, with_ids=False).withColumn(
        "folder", F.lit(folder)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Pass the ``work_folder`` of an interrupted run to resume after its last completed stage.
    """
    work_folder = work_folder or new_folder_path(spark, "corpus")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = f"{work_folder}/{name}"
        if not list_completed_commits(spark, stage_path):
            stage_df = stage(spark, docs, sf_dir)
            with freeing_shuffles(spark):
                stage_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                    next_commit_folder(spark, stage_path)
                )
        docs = spark.read.parquet(list_completed_commits(spark, stage_path)[-1])
    return docs
