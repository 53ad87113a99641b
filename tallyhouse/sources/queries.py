"""Named queries for basic reads and copies of the data layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.functions.numbers import total
from tallyhouse.sources import files
from tallyhouse.sources.lake import (
    Archive,
    Lake,
    read_monthly_table,
    open_layers,
    register_views,
)
from tallyhouse.sources.manifests import parse_manifests
from tallyhouse.sources.snapshots import copy_snapshots


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest bronze snapshot, raising an error if there is none."""
    bronze = open_layers(spark, data_dir).bronze
    return bronze.read(bronze.resolve())


def optional_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the quarantined rows for the latest silver date; 0 if none were written."""
    layers = open_layers(spark, data_dir)
    return layers.quarantine.read(*layers.silver.dates()[-1:]).agg(
        count("*").alias("quarantined_rows"),
        total("cantidad").alias("quarantined_total"),
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the latest release as temp views and read the silver view."""
    register_views(open_layers(spark, data_dir))
    return spark.table("silver")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and checksum of every raw file."""
    raw = open_layers(spark, data_dir).raw
    return raw.measured(raw.read_all())


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every manifest into its ten fields, which are null for malformed manifests."""
    manifests_df = parse_manifests(open_layers(spark, data_dir).raw_manifests)
    return manifests_df.select("file_id", "manifest.*")


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all bronze snapshots into date partitions and read them back."""
    target = Lake.scratch(spark).bronze
    copy_snapshots(open_layers(spark, data_dir).bronze, target)
    return target.read_all()


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the monthly table into one unpartitioned table and read it back."""
    return Lake.scratch(spark).replace_monthly(read_monthly_table(spark, data_dir))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the row count and storage size of each table in an archive."""
    archive = Archive(spark, data_dir)
    tables = {name: archive.table(name) for name in Archive.TABLES}
    return files.table_inventory(tables, archive.path)
