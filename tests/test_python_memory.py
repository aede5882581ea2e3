"""Tests that Python worker memory usage does not grow with the number of input files."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from stallwise.plans.uploads.cells import parse_uploads
from stallwise.sources.files import filter_files_by_kind


def test_files_are_sent_to_python_in_small_arrow_batches(spark):
    def measure_batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.array([batch.nbytes] * len(batch))

    ids_df = spark.newSession().range(100 * spark.sparkContext.defaultParallelism)
    files_df = ids_df.selectExpr(
        "id AS file_id",
        "'upload' AS kind",
        "binary(rpad(id, 50000, 'x')) AS file_bytes",
    )
    batch_sizes = filter_files_by_kind(files_df, "upload").select(
        F.arrow_udf(measure_batch_bytes, "long")("file_bytes")
    )
    assert max(size for (size,) in batch_sizes.collect()) < 2 * 2**20


def test_text_and_workbook_parsing_share_one_python_worker(table, plan_of):
    files_df = table(
        "export_files", {"file_name": "a.csv", "start_row": 1, "file_bytes": b"a\n1"}
    )
    assert plan_of(parse_uploads(files_df), "simple").count("ArrowEvalPython") == 1
