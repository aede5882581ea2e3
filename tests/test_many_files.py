"""Tests that ingesting many small files does not create a task or output file per input file."""

from __future__ import annotations

from stallwise.plans.answers.loading import load_responses
from stallwise.plans.imports.layouts import ORDERS
from stallwise.plans.imports.loading import export_table
from stallwise.sources import files
from stallwise.streaming.ingest import ingest_export_files
from stallwise.streaming.runs import StreamRun
from stallwise.workspace import list_hidden_paths, glob_paths

PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"


def plain_session(spark):
    session = spark.newSession()
    for name in ("parallelism", "threshold"):
        session.conf.unset(f"{PARTITION_DISCOVERY_PREFIX}.{name}")
    return session


def max_tasks_per_stage(spark, job_group):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numCompletedTasks for stage in stages if stage)


def test_listing_uses_fewer_tasks_than_subdirectories(spark, inbox):
    for n in range(300):
        (inbox / f"subject={n}").mkdir()
        (inbox / f"subject={n}/{n}_a.json").write_text("[]")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "many subfolders")
    file_count = files.Inbox(plain_session(spark), str(inbox)).listing().count()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert file_count == 300 and max_tasks_per_stage(spark, "many subfolders") < 300


def test_small_responses_are_compacted_into_one_output_file(
    spark, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_BYTES_PER_TASK", 1)
    (inbox / "kind=campaign_list").mkdir()
    for n in range(400):
        (inbox / f"kind=campaign_list/{n}_a.json").write_text(f'[{{"id": {n}}}]')
    stored_df = (
        load_responses(spark, str(inbox), f"{tmp_path}/tables")
        .table("campaign_list")
        .read()
    )
    assert stored_df.count() == 400 and len(stored_df.inputFiles()) == 1


def test_list_hidden_paths_matches_glob_results(spark, inbox):
    for name in ("_a", "b/.c", "b/d", "_e/_f", "b/g/h/_too deep"):
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_text("x")
    expected = [
        path
        for depth in range(3)
        for path in glob_paths(spark, f"{inbox}{'/*' * depth}/[_.]*")
    ]
    assert (
        sorted(list_hidden_paths(spark, str(inbox), 3)) == sorted(expected)
        and len(expected) == 4
    )


def test_stream_uses_fewer_tasks_than_input_files(spark, inbox, tmp_path):
    for n in range(300):
        (inbox / f"{n}_a.csv").write_text(
            f"order;shipment;processing time;SKU\n{n};s;d;c\n"
        )
    ingest_args = (str(inbox), f"{tmp_path}/table", StreamRun(f"{tmp_path}/progress"))
    query = ingest_export_files(plain_session(spark), *ingest_args, ORDERS)
    query.awaitTermination()
    assert max_tasks_per_stage(spark, str(query.runId)) < 300
    assert export_table(spark, ingest_args[1], ORDERS).read().count() == 300
