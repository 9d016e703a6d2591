"""Helpers for creating and configuring Spark sessions, and running jobs on them."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Streams always enable AQE skew joins. Otherwise, all rows for a hot vehicle key would go to a single join task.
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# These settings affect performance only, not results. Streams apply any that the session leaves unset.
TUNING_CONF = SKEW_JOIN_CONF | {
    # Split a skewed join partition once it is large enough for two tasks, even if that adds a downstream shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Senders produce many small files. This packs more of them into a task, and lets a small batch use more cores.
    "spark.sql.files.openCostInBytes": "1m",
    # Silver writes two partitions per batch; keeping a writer open for each avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Unlike the legacy default, this encoding is fast to write and has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings for an application dedicated to these jobs. They take effect only at startup.
STARTUP_CONF = {
    # Each stream runs in its own session. These let it reuse generated code compiled by earlier streams.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column costs several JVM calls on every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "carstrata", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session with the recommended settings. Master and resources usually come from spark-submit."""
    conf = STARTUP_CONF | {"spark.sql.session.timeZone": "UTC"} | dict(overrides or {})
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    for key, value in get_missing_tuning_conf(spark).items():
        spark.conf.set(key, value)
    return spark


def get_missing_tuning_conf(spark: SparkSession) -> dict[str, str]:
    """Return the recommended settings that are not explicitly set on the session."""
    return {
        key: value
        for key, value in TUNING_CONF.items()
        if spark.conf.get(key, None) is None
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum bytes per partition when scanning files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Whether the rows' size is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. PySpark has no public API for this."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_isolated_session(
    df: DataFrame, values: Mapping[str, str] | None = None
) -> DataFrame:
    """Bind a batch or streaming DataFrame to a clone of its session, with the recommended settings and ``values``.

    The caller's session is unchanged. The clone inherits its views, functions and streaming query listeners.
    """
    return _move_to_session(df, _clone_session(df.sparkSession, values or {}))


def read_with_conf(
    spark: SparkSession,
    values: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return the batch or streaming DataFrame from ``read_fn``, listing and splitting files with the given settings.

    A scan uses the settings of the session that created it, not the one that executes it, so ``read_fn`` gets a
    cloned session, which also has the recommended settings. Downstream operations use the caller's session.
    """
    return _move_to_session(read_fn(_clone_session(spark, values)), spark)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in (
        get_missing_tuning_conf(spark) | SKEW_JOIN_CONF | dict(values)
    ).items():
        cloned_session.conf.set(key, value)
    for listener in spark._jsparkSession.streams().listListeners():
        cloned_session._jsparkSession.streams().addListener(listener)
    return cloned_session


def _move_to_session(df: DataFrame, target_session: SparkSession) -> DataFrame:
    spark = df.sparkSession
    view_name = f"carstrata_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
