from contextlib import ExitStack

import pytest

from tests.helpers import count_tasks_per_stage
from tillwatch.scratch import materialize, scratch_path
from tillwatch.session import limit_arrow_batch_size, workload_defaults

SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def test_defaults_are_reverted_on_exit_and_never_override_user_config(spark):
    session = spark.newSession()
    session.conf.set(OPEN_COST_KEY, "7")
    original_conf = session.conf.getAll
    with workload_defaults(session):
        assert (session.conf.get(SKEW_JOIN_KEY), session.conf.get(OPEN_COST_KEY)) == (
            "true",
            "7",
        )
    assert session.conf.getAll == original_conf


def test_defaults_persist_until_last_overlapping_job_exits(spark):
    session = spark.newSession()
    first_job = ExitStack()
    first_job.enter_context(workload_defaults(session))
    with workload_defaults(session):
        first_job.close()
        assert session.conf.get(SKEW_JOIN_KEY) == "true"
    assert session.conf.get(SKEW_JOIN_KEY, None) is None


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a session that simulates a cluster with no checkpoint directory or shuffle partition count configured."""
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    original_get = session.conf.get
    monkeypatch.setattr(
        session.conf,
        "get",
        lambda key, *args: (
            None if "checkpoint.dir" in key else original_get(key, *args)
        ),
    )
    return session


def test_small_cluster_gets_minimum_shuffle_partition_count(cluster):
    with workload_defaults(cluster):
        assert int(cluster.conf.get("spark.sql.shuffle.partitions")) >= 400


def test_local_session_does_not_override_streaming_checkpoint_config(spark):
    assert not [
        key
        for key in spark.conf.getAll
        if key.startswith("spark.sql.streaming.checkpoint")
    ]


def test_scratch_path_requires_checkpoint_dir_on_cluster(cluster):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster, "rows")


def test_arrow_batch_limit_persists_after_exit_and_never_overrides_user_config(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(key, "1000")
    for session in (default_session, configured_session):
        with workload_defaults(session):
            limit_arrow_batch_size(session)
    assert (default_session.conf.get(key), configured_session.conf.get(key)) == (
        str(4 * 1024 * 1024),
        "1000",
    )


def test_scan_task_count_scales_with_table_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.range(9_000_000, numPartitions=9).selectExpr(
        "xxhash64(id) AS code"
    ).write.parquet(f"{tmp_path}/codes")
    codes_df = session.read.parquet(f"{tmp_path}/codes")
    assert count_tasks_per_stage(
        session, lambda: materialize(codes_df.filter("code % 100000 = 0"))
    ) == [3]


def test_shuffle_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("tillwatch.session._BYTES_PER_PARTITION", 8_000)
    session = spark.newSession()
    for key in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"):
        session.conf.set(f"spark.sql.adaptive.{key}", "1")
    keys_df = session.range(20_000).selectExpr("id % 5000 AS key").distinct()
    assert count_tasks_per_stage(session, lambda: materialize(keys_df))[-1] == 20
