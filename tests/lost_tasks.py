"""Run jobs with injected Python task failures, in a separate process whose Spark session retries failed tasks."""

import multiprocessing
import os
from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ProcessPoolExecutor
from functools import partial

from pyspark import Accumulator, TaskContext
from pyspark.sql import DataFrame, SparkSession

from nearloci.session import build_session, run_concurrently
from tests.support import to_multiset

Job = Callable[[SparkSession, str], DataFrame]

SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "2",
    "spark.default.parallelism": "2",
    "spark.ui.showConsoleProgress": "false",
}


def run_with_and_without_failures(
    jobs: Sequence[Job], folder: str
) -> dict[Job, tuple[Counter, Counter]]:
    """Return each job's rows from a baseline run and from a run where every ``mapInArrow`` task fails twice."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return dict(zip(jobs, pool.submit(_run_twice, jobs, folder).result()))


def _run_twice(jobs: Sequence[Job], folder: str) -> list[tuple[Counter, Counter]]:
    with build_session("local[6,3]", SETTINGS) as spark:
        spark.sparkContext.setLogLevel("OFF")
        actions = [
            partial(lambda job: to_multiset(job(spark, folder)), job) for job in jobs
        ]
        baseline_results = run_concurrently(spark, *actions)

        dataframe_cls = type(spark.range(0))
        n_failures = spark.sparkContext.accumulator(0)
        map_in_arrow = dataframe_cls.mapInArrow
        dataframe_cls.mapInArrow = lambda df, func, schema: map_in_arrow(
            df, _inject_failures(func, n_failures), schema
        )
        retried_results = run_concurrently(spark, *actions)
        assert n_failures.value >= 2 * len(jobs)
    return list(zip(baseline_results, retried_results))


def _inject_failures(func: Callable, n_failures: Accumulator) -> Callable:
    """Crash the first attempt at the end of its input, with files still open, and the second after its last output."""

    def run_attempt(batches):
        attempt_number = TaskContext.get().attemptNumber()

        def crash_when_exhausted(items, failing_attempt):
            yield from items
            if attempt_number == failing_attempt:
                os._exit(1)

        yield from crash_when_exhausted(func(crash_when_exhausted(batches, 0)), 1)
        n_failures.add(attempt_number)

    return run_attempt
