"""Spark session configuration and helpers for running independent writes concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These do not affect results; they only improve performance and make displayed timestamps unambiguous.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet has no statistics for Spark's default INT96 timestamps, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_TASKS_PER_CORE = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def balanced_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily split file scans into several tasks per core, unless the session already sets `minPartitionNum`.

    Spark targets one task per core, but whole files rarely pack that evenly. The few remaining tasks then run in a
    second wave that takes as long as the first while most cores sit idle.
    """
    min_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return session_defaults(
        spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    )


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run independent functions concurrently so that straggler tasks in one do not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(funcs) or 1) as pool:
        futures = [pool.submit(inherit_job_group(func)) for func in funcs]
    return [future.result() for future in futures]


def map_concurrently[Item](
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], object]
) -> list:
    """Apply `func` to each item concurrently."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
