"""Check that a scratch space cleans up only the intermediate data written within its scope."""

from __future__ import annotations

from stallwise.workspace import glob_paths, scratch_space, write_scratch


def test_scratch_space_deletes_only_data_written_in_scope(spark):
    outer_path = write_scratch(spark.range(1))
    with scratch_space(spark):
        inner_path = write_scratch(spark.range(1))
        assert glob_paths(spark, inner_path)
    assert glob_paths(spark, outer_path) and not glob_paths(spark, inner_path)
