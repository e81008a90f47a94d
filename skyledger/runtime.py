"""Spark session configuration and runtime helpers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skyledger.schema import Columns

# Applied to every session that parses payloads or writes tables.
REQUIRED_SETTINGS = {
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default encoding, this one has column statistics, enabling data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Applied to sessions created by the library. These do not affect results.
TUNING_SETTINGS = {
    # Response bodies are highly compressible, so even a 1 MB partition takes seconds to parse.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Up to this threshold, listing partition directories on the driver is faster than running a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_or_create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Configure the master and resources via ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**TUNING_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def apply_required_settings(spark: SparkSession) -> None:
    """Apply ``REQUIRED_SETTINGS`` to the session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


def get_java_class(spark: SparkSession, class_name: str) -> Any:
    """Return a class from Spark's JVM, for file system and JDBC APIs that PySpark doesn't wrap."""
    return getattr(spark._jvm, class_name)


def get_hadoop_conf(spark: SparkSession) -> Any:
    """Return the Hadoop configuration that Spark uses for file system access."""
    return spark._jsc.hadoopConfiguration()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def no_rows(spark: SparkSession, schema: Columns) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
        )
        .limit(0)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks can be recomputed."""
    _ensure_active_session(rows.sparkSession)
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _ensure_active_session(spark: SparkSession) -> None:
    """Set the JVM's active session for the current thread if it has none.

    Spark compares cached plans using the active session's settings and memoizes the result. A background thread
    would otherwise use the defaults, causing later queries to miss any cached plan that parses JSON.
    """
    session_class = get_java_class(spark, "org.apache.spark.sql.SparkSession")
    if session_class.getActiveSession().isEmpty():
        session_class.setActiveSession(spark._jsparkSession)


@contextmanager
def in_background(action: Callable[[], Any]) -> Iterator[Future]:
    """Run ``action`` on a background thread in the caller's job group and wait for it on context exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(SparkSession.active())(action))
        yield future
        future.result()


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ExitStack() as stack:
        futures = [stack.enter_context(in_background(action)) for action in actions]
    return [future.result() for future in futures]
