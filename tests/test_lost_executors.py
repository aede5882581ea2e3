"""Tests that results are unchanged when shuffle output is lost mid-job, as on executor failure."""

from __future__ import annotations

import threading
from contextlib import contextmanager

import pytest

from stallwise.plain_sql import statement
from stallwise.plans.catalog.queries import product_identity_groups
from stallwise.plans.logistics.queries import logistics_allocation
from stallwise.plans.pivots.queries import pivot_ranked_groups
from tests.comparing import assert_matches_sql

# Spark aborts a stage after four failed attempts.
EXECUTOR_LOSS_COUNT = 3


@contextmanager
def losing_shuffle_output(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_shuffle_output():
        for _ in range(EXECUTOR_LOSS_COUNT):
            if not stop_event.wait(0.6):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=remove_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        logistics_allocation,
        pivot_ranked_groups,
        product_identity_groups,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, rough_dir, query):
    with losing_shuffle_output(spark):
        assert_matches_sql(
            query(spark, rough_dir), statement(query.__name__), rough_dir
        )


def test_lost_shuffle_output_is_recomputed(spark, rough_dir):
    sc = spark.sparkContext
    df = logistics_allocation(spark, rough_dir)
    spark_env = sc._jsc.sc().env()
    tracker = sc.statusTracker()

    def run_and_count_stages(job_group):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        assert_matches_sql(df, statement("logistics_allocation"), rough_dir)
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        return sum(stage.numCompletedTasks > 0 for stage in stages if stage)

    run_and_count_stages("first")
    assert run_and_count_stages("from shuffle output") == 1
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert run_and_count_stages("after the loss") > 1
