"""Recover text from a directory of files in legacy encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.models.encodings import MIN_CONFIDENCE, EncodingModel, choose_encodings
from stallwise.operators.columns import with_computed_columns
from stallwise.operators.joins import broadcast_or_salted_join
from stallwise.plans.uploads.formats import TEXT_EXTENSIONS
from stallwise.sinks.tables import SnapshotTable
from stallwise.sources.decoding import decode_text
from stallwise.sources.files import FILE_KEY, Inbox, build_extension_filter

_IS_TEXT = build_extension_filter(*TEXT_EXTENSIONS)


def write_detected_encodings(
    inbox: Inbox, model: EncodingModel, target_path: str
) -> DataFrame:
    """Write each text file's ``guess``, ``confidence`` and ``encoding_name``, and return them."""
    detected_df = choose_encodings(inbox.pieces(_IS_TEXT), ["uri", "modified"], model)
    encodings_df = detected_df.withColumns(inbox.details()).selectExpr(
        *FILE_KEY, "uri", "guess", "confidence", "chosen_encoding AS encoding_name"
    )
    table = SnapshotTable(inbox.spark, target_path)
    table.replace_periods(encodings_df)
    return table.read(like=encodings_df)


def filter_uncertain_encodings(encodings_df: DataFrame) -> DataFrame:
    """Return files whose predicted encoding was rejected for low confidence, for manual review."""
    return encodings_df.filter(F.col("confidence") < MIN_CONFIDENCE)


def decode_with_recorded_encodings(inbox: Inbox, encodings_df: DataFrame) -> DataFrame:
    """Decode each ``part`` of each file into ``text`` using the file's recorded encoding."""
    lookup_df = encodings_df.select("uri", *FILE_KEY, "encoding_name")
    chunks_df = broadcast_or_salted_join(
        inbox.pieces(_IS_TEXT), lookup_df, "uri", ["part"]
    )
    decoded_df = with_computed_columns(
        chunks_df, decoded=decode_text(F.col("file_bytes"), F.col("encoding_name"))
    )
    return decoded_df.select(*FILE_KEY, "part", "decoded.text")


def accuracy_by_encoding(trials_df: DataFrame) -> DataFrame:
    """Compute the fraction of files whose ``text_md5`` equals ``true_md5``, per ``true_encoding``."""
    return trials_df.groupBy("true_encoding").agg(
        F.expr("count(*) AS files"),
        F.expr("count_if(text_md5 = true_md5) AS recovered"),
        F.expr(f"count_if(confidence < {MIN_CONFIDENCE}) AS doubtful"),
        F.expr("count_if(text_md5 = true_md5) / count(*) AS accuracy"),
    )
