"""Spark configuration tuned for this workload: many small files, skewed keys and large streaming state."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# A cluster with dynamic allocation starts with few cores, and a streaming query's
# state partition count is fixed once it has started.
_MIN_CLUSTER_TASKS = 200

# Python workers use memory outside the executor heap and hold several copies of each Arrow batch.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}

_DEFAULTS = {
    **_ARROW_BATCH_CONF,
    # Chunk and gold files are small, so pack more of them into each task.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Payments expand to ten times their on-disk size when a task groups or sorts them.
    "spark.sql.files.maxPartitionBytes": str(32 * 1024 * 1024),
    # Splitting the skewed join partition of a chain merchant is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Micro-batches and iterations repeat the same stages, so let them reuse the compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Lowercasing header names doesn't need ICU, which takes seconds to load on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Use RocksDB because state has one row per merchant-customer pair and outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Compressed input bytes per initial shuffle partition.
_BYTES_PER_PARTITION = 4 * 1024 * 1024
_MAX_PARTITIONS = 20_000
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Spark reports a size above this threshold for inputs without size statistics.
_UNKNOWN_SIZE_BYTES = 2**56

# Reference count of each temporarily applied setting, keyed by session and config key.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = threading.Lock()


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def task_slots(spark: SparkSession) -> int:
    """Return the minimum number of tasks needed to keep all cores busy."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_single_machine(spark) else max(cores, _MIN_CLUSTER_TASKS)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of the inputs of `df` without running a job. Inputs of unknown size are ignored."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def _default_conf(spark: SparkSession) -> dict[str, str]:
    slots = task_slots(spark)
    # AQE coalesces small shuffle partitions, but doesn't split the large partitions of an aggregation.
    cluster_conf = {_INITIAL_PARTITIONS_KEY: str(8 * slots)}
    return {
        **_DEFAULTS,
        **({} if is_single_machine(spark) else cluster_conf),
        "spark.sql.shuffle.partitions": str(2 * slots),
        # List chunk folders with one task per core instead of one per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(slots),
    }


def shuffle_partition_conf(df: DataFrame) -> dict[str, str]:
    """Return config overrides that scale the initial shuffle partition count with the input size of `df`."""
    spark = df.sparkSession
    defaults = _default_conf(df.sparkSession)
    configured = spark.conf.get(
        "spark.sql.shuffle.partitions", defaults["spark.sql.shuffle.partitions"]
    )
    target = min(estimate_input_bytes(df) // _BYTES_PER_PARTITION, _MAX_PARTITIONS)
    return (
        {_INITIAL_PARTITIONS_KEY: str(target)}
        if target > int(defaults.get(_INITIAL_PARTITIONS_KEY, configured))
        else {}
    )


def _set_if_unset(spark: SparkSession, key: str, value: str) -> bool:
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    return is_unset


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the default Arrow batch size limit for the rest of the session.

    Lazy DataFrames that pass long strings to Python are evaluated after `workload_defaults` has exited,
    so this setting is never reverted.
    """
    for key, value in _ARROW_BATCH_CONF.items():
        with _conf_lock:
            if _conf_ref_counts[spark, key] or _set_if_unset(spark, key, value):
                _conf_ref_counts[spark, key] += 1


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the workload defaults. The cluster configuration and `settings` take precedence."""
    builder = (
        SparkSession.builder.appName("tillwatch")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Streaming queries build and compile the same plans for every micro-batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _default_conf(spark).items():
        _set_if_unset(spark, key, value)
    return spark


@contextmanager
def workload_defaults(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply the workload defaults and `more` to a session, without overriding its existing settings."""
    conf = {**_default_conf(spark), **(more or {})}
    with _conf_lock:
        acquired_keys = [
            key
            for key, value in conf.items()
            if _conf_ref_counts[spark, key] or _set_if_unset(spark, key, value)
        ]
        _conf_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _conf_lock:
            for key in acquired_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)
