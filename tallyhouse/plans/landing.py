"""Populate a lake by landing downloads in the raw zone or restoring layers from an archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from tallyhouse.errors import SnapshotNotFound
from tallyhouse.functions.periods import iso_utc, utc_day
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schema import CONTEXT_TABLE_SCHEMAS
from tallyhouse.sources.files import HadoopFolder, copy_files, list_files, write_files
from tallyhouse.sources.lake import Archive, Lake
from tallyhouse.sources.manifests import (
    manifest_to_json,
    with_size_and_checksum,
    parse_manifests,
)
from tallyhouse.sources.raw import (
    MANIFEST_SUFFIX,
    RawFolder,
    with_stored_size_and_checksum,
    build_raw_path,
)
from tallyhouse.sources.scratch import pin
from tallyhouse.sources.snapshots import SnapshotReader, SnapshotTable, copy_snapshots


def land_downloads(downloads: DataFrame, lake: Lake) -> DataFrame:
    """Write the latest download per filename and UTC date to the raw zone as is, with a manifest.

    A rerun overwrites only files with the same date and name. Returns the stored manifests for
    the affected dates.
    """
    latest_downloads, dates = _get_latest_downloads(downloads, lake)
    # Write the manifest first so readers never see a file without its manifest.
    manifest_and_file = array(_manifest_file_struct(), struct("path", "content"))
    with lake.raw.publishing(*dates):
        write_files(
            with_size_and_checksum(latest_downloads).select(inline(manifest_and_file)),
            lake.raw.root,
        )
    return parse_manifests(lake.raw.manifests(*dates)).select("manifest.*")


def land_folder(folder: str, lake: Lake) -> DataFrame:
    """Like ``land_downloads`` for externally fetched files, using modification time as fetch time.

    Files are hashed and copied as streams on the executors, so there is no file size limit.
    """
    source = HadoopFolder(lake.spark, folder)
    if not source.exists():
        raise SnapshotNotFound(f"There is no folder {folder}.")
    downloads = pin(list_files(lake.spark, folder)).select(
        col("path").alias("download_id"),
        concat(lit(f"{source.uri}/"), "path").alias("source_url"),
        substring_index("path", "/", -1).alias("raw_filename"),
        col("modified").alias("fetched_at"),
        "size",
    )
    latest_downloads, dates = _get_latest_downloads(downloads, lake)
    files_to_land = pin(
        with_stored_size_and_checksum(latest_downloads, folder, "download_id")
    )
    with lake.raw.publishing(*dates):
        write_files(
            files_to_land.select(inline(array(_manifest_file_struct()))), lake.raw.root
        )
        copy_files(
            files_to_land.withColumnRenamed("download_id", "source"),
            folder,
            lake.raw.root,
        )
    return parse_manifests(lake.raw.manifests(*dates)).select("manifest.*")


def _get_latest_downloads(
    downloads: DataFrame, lake: Lake
) -> tuple[DataFrame, list[str]]:
    """Return deduplicated downloads with source metadata and target ``path``, and the affected dates."""
    dated_downloads = downloads.withColumn("ingestion_date", utc_day("fetched_at"))
    # Deduplicate on metadata only, so the content of duplicate downloads is never shuffled.
    latest_id = F.max(struct("fetched_at", "download_id"))["download_id"].alias(
        "download_id"
    )
    latest_ids_df = (
        dated_downloads.groupBy("ingestion_date", "raw_filename")
        .agg(latest_id)
        .select("download_id")
    )
    latest_downloads = lookup_join(
        dated_downloads, latest_ids_df, ["download_id"], "semi"
    ).withColumns(
        {
            "source_system": lit(lake.origin.source_system),
            "dataset_name": lit(lake.origin.dataset_name),
            "record_source": lit(lake.origin.record_source),
            "ingestion_datetime_utc": iso_utc("fetched_at"),
            "path": build_raw_path("ingestion_date", "raw_filename"),
        }
    )
    return (
        latest_downloads,
        SnapshotTable(dated_downloads, date_column="ingestion_date").dates(),
    )


def _manifest_file_struct() -> Column:
    return struct(
        concat("path", lit(MANIFEST_SUFFIX)).alias("path"),
        manifest_to_json().cast("binary").alias("content"),
    )


def restore_raw(
    files: SnapshotReader, manifests: DataFrame | None, raw: RawFolder, dates: list[str]
) -> DataFrame:
    """Restore the archived files for ``dates`` to date partitions, with their manifests if given.

    If filenames collide within a date, every file but the first is written to its own subfolder.
    Returns the restored ``path`` for each ``file_id``.
    """
    files_df = files.read(*dates)
    key_columns = ["ingestion_date", "raw_filename"]
    filename_counts = files_df.groupBy(*key_columns).agg(
        F.min("file_id").alias("first"), count("*").alias("n")
    )
    subfolder = when(col("file_id") != col("first"), concat(lit("file-"), "file_id"))
    files_with_paths = lookup_join(
        files_df, filename_counts.filter("n > 1"), key_columns, "left"
    ).withColumn("path", build_raw_path(*key_columns, subfolder))
    outputs = files_with_paths.select("path", "content")
    if manifests is not None:
        manifest_files = manifests.join(
            files_with_paths.select("file_id", "path"), "file_id"
        ).select(concat("path", lit(MANIFEST_SUFFIX)), col("body").cast("binary"))
        outputs = outputs.union(manifest_files)
    with raw.publishing(*dates):
        write_files(outputs, raw.root)
    return files_with_paths.select("file_id", "path")


def restore_archive(archive: Archive, lake: Lake) -> None:
    """Restore every layer of an archive into a lake."""
    restore_raw(archive.raw, archive.raw_manifests, lake.raw, archive.raw.dates())
    copy_snapshots(archive.bronze, lake.bronze)
    copy_snapshots(archive.quarantine, lake.quarantine)
    copy_snapshots(archive.silver, lake.silver)
    lake.replace_monthly(archive.monthly)
    for name in filter(archive.holds, CONTEXT_TABLE_SCHEMAS):
        lake.replace_context(name, archive.context(name))
