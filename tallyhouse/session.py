"""Spark session configuration, run timestamps and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from threading import Lock
from time import monotonic
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These can only be set before the session starts.
START_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Cluster configuration takes precedence over these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.session.timeZone": "UTC",
}

# Shorter steps do not shuffle enough data to justify a garbage collection.
LONG_STEP_SECONDS = 10

_SETTINGS_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**START_SETTINGS, **(settings or {})}).getOrCreate()
    return tune_scans(_apply_default_settings(spark, DEFAULT_SETTINGS))


def tune_scans(spark: SparkSession) -> SparkSession:
    """Configure smaller input splits, without overriding explicit session settings.

    Count tables compress to two bytes per row, so Spark's minimum split of 4 MiB holds millions of
    rows. Also, one date of an unpartitioned table spans only some of the splits, leaving cores idle
    unless there are more splits than cores. Call this on externally created sessions.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.files.minPartitionNum": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    return _apply_default_settings(spark, settings)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def shuffle_partitions(
    spark: SparkSession, num_partitions: int | None
) -> Iterator[None]:
    """Temporarily set the shuffle partition count to ``num_partitions``, if given."""
    key = "spark.sql.shuffle.partitions"
    with _SETTINGS_LOCK:
        original_value = spark.conf.get(key)
        spark.conf.set(key, num_partitions or original_value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Trigger a driver GC after a long-running block so Spark can clean up unused shuffle files.

    Spark keeps them until the driver next collects garbage, so they otherwise accumulate in loops.
    """
    start_time = monotonic()
    yield
    if monotonic() - start_time >= LONG_STEP_SECONDS:
        spark._jvm.System.gc()


def resolve_utc_time(timestamp: datetime | None = None) -> datetime:
    """Return ``timestamp`` in UTC, defaulting to now. Naive datetimes are treated as UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], width: int = 8
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small jobs use cores that large ones leave idle.

    Waits for all jobs, then returns their results in submission order or raises the first failure.
    """
    with ThreadPoolExecutor(width) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
