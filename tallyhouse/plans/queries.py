"""Load jobs exposed as named queries. Each writes to a scratch lake and returns the stored output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import bronze
from tallyhouse.plans.inference import preview_columns, parse_typed_values
from tallyhouse.plans.inspection import (
    audit_headers,
    audit_manifests,
    diff_files,
    profile_columns,
)
from tallyhouse.plans.landing import land_downloads, restore_raw
from tallyhouse.plans.monthly import load_monthly
from tallyhouse.plans.refresh import refresh
from tallyhouse.schema import ANALYSIS_YEAR, LINEAGE_COLUMNS, WIDE_SCHEMA
from tallyhouse.session import run_in_parallel, resolve_utc_time
from tallyhouse.sources.lake import Archive, Lake, open_layers
from tallyhouse.sources.scratch import pin
from tallyhouse.sources.snapshots import SnapshotReader, SnapshotTable, copy_snapshots

FileIdMapper = Callable[[DataFrame], DataFrame]


def _restore_latest_raw(
    spark: SparkSession, data_dir: str, manifests: bool
) -> tuple[Lake, FileIdMapper]:
    """Return a scratch lake with the latest raw release, and a mapper to the original file IDs."""
    source = open_layers(spark, data_dir)
    lake = Lake.scratch(spark)
    if isinstance(source, Lake):
        lake.raw = source.raw
        return lake, lambda df: df
    manifests_df = source.raw_manifests if manifests else None
    paths = restore_raw(source.raw, manifests_df, lake.raw, [source.raw.resolve()])

    def with_archived_ids(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df.withColumnRenamed("file_id", "path"), paths, ["path"]
        )
        return joined_df.select(df.columns)

    return lake, with_archived_ids


def _lake_with_latest_raw(spark: SparkSession, data_dir: str, manifests: bool) -> Lake:
    return _restore_latest_raw(spark, data_dir, manifests)[0]


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest download per file and day in the raw zone, and return the manifests."""
    return land_downloads(Archive(spark, data_dir).downloads, Lake.scratch(spark))


def profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in the latest raw files before loading."""
    lake = _lake_with_latest_raw(spark, data_dir, manifests=False)
    return profile_columns(lake.raw.release().passages)


def raw_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and extra columns in each raw file's header."""
    raw = open_layers(spark, data_dir).raw
    return audit_headers(raw.passages(raw.read_all()))


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every raw file's date, size and checksum against its manifest."""
    source = open_layers(spark, data_dir)
    return audit_manifests(
        source.raw.measured(source.raw.read_all()), source.raw_manifests
    )


def raw_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare checksums to list added, removed, changed and unchanged files in the latest raw release."""
    raw = open_layers(spark, data_dir).raw
    return diff_files(raw.measured(raw.previous()), raw.measured(raw.latest()))


def scan_csv_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest raw files with valid headers as typed rows, and warn about rejected files."""
    raw = open_layers(spark, data_dir).raw
    date = raw.resolve()
    chunks = raw.passages(raw.read(date))
    validations = pin(bronze.validate_headers(chunks))
    bronze.report_rejections(
        validations, bronze.get_rejected_files_layer(Lake.scratch(spark), "scan"), date
    )
    return bronze.parse_wide_rows(chunks, validations).select(*WIDE_SCHEMA.names)


def scan_csv_year(
    spark: SparkSession, data_dir: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Read the latest raw files, filtered to one year."""
    return scan_csv_lenient(spark, data_dir).filter(col("ano") == year)


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest raw files with schema inference, casting each value to its column's type."""
    lake, with_archived_ids = _restore_latest_raw(spark, data_dir, manifests=False)
    return with_archived_ids(parse_typed_values(lake.raw.release().passages))


def raw_first_look(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the columns of the latest raw files, with inferred types and the first five values."""
    lake, with_archived_ids = _restore_latest_raw(spark, data_dir, manifests=False)
    return with_archived_ids(preview_columns(lake.raw.release().passages))


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the lineage columns that would be added to each valid raw file's rows."""
    source = open_layers(spark, data_dir)
    validations = bronze.validate_files(
        source.raw.passages(source.raw.read_all()), source.raw_manifests
    )
    valid_files = validations.filter(col("status") == bronze.LOADED)
    return bronze.stamp_lineage(valid_files, resolve_utc_time()).select(
        "file_id", *LINEAGE_COLUMNS
    )


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest raw files as a typed bronze snapshot with lineage."""
    return bronze.load_bronze(_lake_with_latest_raw(spark, data_dir, manifests=True))


def bronze_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest raw files into bronze, and return the values of their extra columns."""
    lake, with_archived_ids = _restore_latest_raw(spark, data_dir, manifests=True)
    bronze.load_bronze(lake)
    return with_archived_ids(lake.extras.latest())


def csv_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zero-filled monthly analytics table for one year from the latest raw files."""
    return load_monthly(_lake_with_latest_raw(spark, data_dir, manifests=False))


def lakehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every load and quality gate on the latest raw files, and list the tables written."""
    return refresh(_lake_with_latest_raw(spark, data_dir, manifests=True), strict=False)
