"""Spark sessions tuned for the library's jobs. Results are the same with any other session."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # The jobs build and compile many small query plans; these settings reduce the per-plan overhead.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MIN_TASK_BYTES = 32 << 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("nearloci").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that is much more expensive than its input size suggests."""
    n_cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return n_cores
    return max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_source_bytes(df: DataFrame) -> int | None:
    """Return the estimated size in bytes of the largest source table of ``df``, or None if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = max(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return None if n_bytes == 2**63 - 1 else n_bytes


def repartition_by_source_size(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for expensive per-row work, based on the size of its largest source table.

    A source with at least one input split per core is left unchanged, so parallelism scales with its size without a
    shuffle. Only smaller sources are repartitioned.
    """
    spark = df.sparkSession
    n_bytes = estimate_source_bytes(df)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        n_bytes is None
        or n_bytes >= n_cores * get_max_partition_bytes(spark)
        or n_bytes <= MIN_TASK_BYTES
    ):
        return df
    return df.repartition(min(n_cores, math.ceil(n_bytes / MIN_TASK_BYTES)))


@contextmanager
def temporary_conf(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each query in the block finishes. Intended for steps that write to storage."""
    return temporary_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
