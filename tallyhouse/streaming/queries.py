"""Named queries for the streaming jobs. Each replays an archive table into scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import (
    BRONZE_SCHEMA,
    DOWNLOADS_SCHEMA,
    RAW_FILES_SCHEMA,
    SILVER_SCHEMA,
)
from tallyhouse.sources.lake import Archive, Lake
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.streaming.job import read_parquet_stream
from tallyhouse.streaming.loads import BronzeLoader, SilverLoader, VaultLoader
from tallyhouse.streaming.monitors import (
    FileQualityMonitor,
    Monitor,
    StateMonthTotalsMonitor,
    FileVersionMonitor,
)


def _run_monitor_once(monitor_cls: type[Monitor], stream_df: DataFrame) -> DataFrame:
    """Run a monitor once. Its state is not reused, so it is partitioned for the current cores."""
    spark = stream_df.sparkSession
    job = monitor_cls(
        spark,
        create_scratch_dir(spark),
        state_stores=spark.sparkContext.defaultParallelism,
    )
    return job.catch_up(stream_df)


def stream_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw files into bronze and return the log of loaded and rejected files."""
    archive = Archive(spark, data_dir)
    job = BronzeLoader(Lake.scratch(spark), lambda *dates: archive.raw_manifests)
    return job.catch_up(
        read_parquet_stream(spark, archive.path("raw_files"), RAW_FILES_SCHEMA)
    ).drop("reason")


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze rows into silver for the dates not yet loaded, and summarize the output."""
    archive = Archive(spark, data_dir)
    job = SilverLoader(Lake.scratch(spark), skip=archive.silver.dates())
    stream_df = read_parquet_stream(spark, archive.path("bronze_counts"), BRONZE_SCHEMA)
    return job.catch_up(stream_df).drop("quarantined_total")


def stream_vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new keys from a stream of silver rows into a vault, and summarize its tables."""
    stream_df = read_parquet_stream(
        spark, Archive(spark, data_dir).path("silver_counts"), SILVER_SCHEMA
    )
    return VaultLoader(spark, create_scratch_dir(spark)).catch_up(stream_df)


def stream_new_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of downloads to one row per file version."""
    stream_df = read_parquet_stream(
        spark, Archive(spark, data_dir).path("downloads"), DOWNLOADS_SCHEMA
    )
    return _run_monitor_once(FileVersionMonitor, stream_df)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quality rule violations per source file in a stream of silver rows."""
    stream_df = read_parquet_stream(
        spark, Archive(spark, data_dir).path("silver_counts"), SILVER_SCHEMA
    )
    return _run_monitor_once(FileQualityMonitor, stream_df)


def stream_state_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a bronze stream into monthly totals per state, using each month's latest release."""
    stream_df = read_parquet_stream(
        spark, Archive(spark, data_dir).path("bronze_counts"), BRONZE_SCHEMA
    )
    return _run_monitor_once(StateMonthTotalsMonitor, stream_df)
