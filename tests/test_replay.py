"""Tests for the overhead of replaying stored data as a stream."""

from pyspark.sql.functions import expr

from tillwatch.folders import Folder
from tillwatch.streaming.job import BatchJob
from tillwatch.streaming.replay import LandingReplay, Replay

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class RecordingJob(BatchJob):
    def __init__(self, spark, folder, inspect_batch):
        super().__init__(spark, str(folder))
        self.look, self.seen = inspect_batch, []

    def process(self, batch, batch_no):
        self.seen.append(self.look(batch))


def test_replay_uses_one_listing_task_per_core_in_external_session(spark, tmp_path):
    session = spark.newSession()
    replay = Replay(session.range(2).selectExpr("int(id) AS load_no"))
    job = RecordingJob(
        session, tmp_path, lambda _: session.conf.get(LISTING_PARALLELISM_KEY)
    )
    replay.feed(job.start(replay.stream))
    assert job.seen == [str(spark.sparkContext.defaultParallelism)] * 2


def test_run_each_lists_only_the_current_load(spark, tmp_path):
    def count_files_and_visible_loads(batch):
        paths = [file.path for file in batch.collect()]
        return len(paths), Folder(spark, paths[0].rsplit("/", 3)[0]).entry_count()

    files_df = spark.range(8).selectExpr(
        "string(id) AS chunk_id", "timestamp_seconds(id) AS landed_at", "'a' AS content"
    )
    replay = LandingReplay(files_df, load=expr("int(chunk_id) div 2"))
    replay.run_each(job := RecordingJob(spark, tmp_path, count_files_and_visible_loads))
    assert job.seen == [(2, 1)] * 4


def test_replay_partitions_by_load_without_sorting(spark):
    replay = Replay(
        spark.range(60, numPartitions=2).selectExpr("id", "int(id % 3) AS load_no")
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert replay.loads == [0, 1, 2]
