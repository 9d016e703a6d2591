"""Tests for listing a landing directory with many small files."""

import uuid

from carstrata.sources.files import read_lines
from carstrata.streaming.ingest import FeedIngest
from tests.builders import write_lines


def run_marker_job(spark) -> int:
    """Run a trivial job and return its ID. IDs are sequential, so two markers bound the jobs run between them."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    spark.range(1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return max(sc.statusTracker().getJobIdsForGroup(group_id))


def test_lists_and_ingests_many_files_without_one_task_per_file(
    spark, warehouse, tmp_path
):
    feed = tmp_path / "feed"
    tracker = spark.sparkContext.statusTracker()
    n_files = 4 * max(32, spark.sparkContext.defaultParallelism)
    for index in range(n_files):
        write_lines(feed / f"sender-{index}" / "report.json", {"id": index})
    ingest = FeedIngest.into(warehouse, "landed", str(feed))
    first_job_id = run_marker_job(spark)
    assert ingest.run().n_total == read_lines(spark, str(feed)).count() == n_files
    stage_ids = [
        stage_id
        for job_id in range(first_job_id, run_marker_job(spark))
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        <= n_files / 2
    )
    assert ingest.table.records().select("file_path").distinct().count() == n_files
