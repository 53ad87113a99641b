"""The two storage layouts: a date-partitioned data lake and an archive of flat tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.errors import SnapshotNotFound
from tallyhouse.schema import (
    BRONZE_SCHEMA,
    CONTEXT_TABLE_SCHEMAS,
    EXTRA_VALUES_SCHEMA,
    MONTHLY_SCHEMA,
    QUARANTINE_SCHEMA,
    SILVER_SCHEMA,
    SourceMetadata,
)
from tallyhouse.sources.files import HadoopFolder, create_empty_df
from tallyhouse.sources.raw import RawFolder, RawTable
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.snapshots import SnapshotFolder, SnapshotTable, TableSetFolder

# Snapshot name used for tables that are not partitioned by date.
UNDATED = "current"


class Lake:
    """Where the jobs write: ``ROOT/ZONE/SOURCE/DATASET/ingestion_date=DATE/``."""

    def __init__(
        self, spark: SparkSession, root: str, origin: SourceMetadata = SourceMetadata()
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.origin = origin
        self.raw = RawFolder(spark, self.folder("raw"))
        self.bronze = self.layer("bronze", BRONZE_SCHEMA)
        self.extras = self.layer(
            "bronze_extras", EXTRA_VALUES_SCHEMA, beside=self.bronze, role="extras"
        )
        self.silver = self.layer("silver", SILVER_SCHEMA)
        self.quarantine = self.layer(
            "quarantine", QUARANTINE_SCHEMA, beside=self.silver, role="quarantine"
        )
        self.monthly_store = self.layer("monthly", MONTHLY_SCHEMA, label="table")
        self.vault = TableSetFolder(spark, self.folder("vault"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared storage that lasts until the application exits."""
        return cls(spark, create_scratch_dir(spark))

    def folder(self, zone: str) -> str:
        """Return this dataset's directory in the given zone."""
        return f"{self.root}/{zone}/{self.origin.source_system.lower()}/{self.origin.dataset_name}"

    def layer(self, zone: str, schema: StructType, **options) -> SnapshotFolder:
        """Return this dataset's Parquet snapshot store in the given zone."""
        return SnapshotFolder(self.spark, self.folder(zone), schema, **options)

    @property
    def raw_manifests(self) -> DataFrame:
        return self.raw.manifests(*self.raw.dates())

    @property
    def monthly(self) -> DataFrame:
        return self.monthly_store.read(self.monthly_store.resolve())

    def replace_monthly(self, df: DataFrame) -> DataFrame:
        """Replace the unpartitioned monthly table and read it back."""
        return self.monthly_store.write(UNDATED, df)

    def context(self, name: str) -> DataFrame:
        """Read a context table listed in ``CONTEXT_TABLE_SCHEMAS``."""
        store = self._context_store(name)
        return store.read(store.resolve())

    def replace_context(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a context table listed in ``CONTEXT_TABLE_SCHEMAS`` and read it back."""
        return self._context_store(name).write(
            UNDATED, df.to(CONTEXT_TABLE_SCHEMAS[name])
        )

    def _context_store(self, name: str) -> SnapshotFolder:
        return self.layer(f"context/{name}", CONTEXT_TABLE_SCHEMAS[name], label="table")


class Archive:
    """A read-only copy of a lake, with all dates of each layer in a single Parquet table."""

    TABLES = (
        "downloads",
        "raw_files",
        "raw_manifests",
        "bronze_counts",
        "silver_counts",
        "quarantine_counts",
        "monthly_counts",
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the path of a table's file or directory."""
        return f"{self.root}/{table_name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def context(self, name: str) -> DataFrame:
        """Read a context table listed in ``CONTEXT_TABLE_SCHEMAS``."""
        return self.table(name)

    def holds(self, name: str) -> bool:
        return HadoopFolder(self.spark, self.path(name)).exists()

    def _layer(self, name: str) -> SnapshotTable:
        # Rows only change when their file does, so file metadata detects changes without a data scan.
        version_columns = ("_metadata.file_name", "_metadata.file_modification_time")
        return SnapshotTable(self.table(name), name, telling=version_columns)

    @cached_property
    def downloads(self) -> DataFrame:
        return self.table("downloads")

    @cached_property
    def raw(self) -> RawTable:
        return RawTable(self.table("raw_files"), "raw_files", "ingestion_date")

    @cached_property
    def raw_manifests(self) -> DataFrame:
        return self.table("raw_manifests")

    @cached_property
    def bronze(self) -> SnapshotTable:
        return self._layer("bronze_counts")

    @cached_property
    def silver(self) -> SnapshotTable:
        return self._layer("silver_counts")

    @cached_property
    def quarantine(self) -> SnapshotTable:
        if not self.holds("quarantine_counts"):
            return SnapshotTable(
                create_empty_df(self.spark, QUARANTINE_SCHEMA), "quarantine_counts"
            )
        return self._layer("quarantine_counts")

    @cached_property
    def monthly(self) -> DataFrame:
        return self.table("monthly_counts")


# Both expose ``raw``, ``raw_manifests``, ``bronze``, ``silver``, ``quarantine``, ``monthly`` and
# ``context``.
Layers = Lake | Archive


def open_layers(spark: SparkSession, root: str) -> Layers:
    """Open ``root`` for reading as an archive or a single-dataset lake, based on its layout."""
    folder = HadoopFolder(spark, root)
    if folder.holds("*.parquet"):
        return Archive(spark, root)
    sources, datasets = (
        {
            entry.name
            for entry in folder.entries("{raw,bronze,silver,monthly}" + glob_suffix)
        }
        for glob_suffix in ("/*", "/*/*")
    )
    if len(sources) != 1 or len(datasets) != 1:
        raise SnapshotNotFound(
            f"{root} holds no archive, and no lake of exactly one dataset."
        )
    return Lake(spark, root, SourceMetadata(*sources, *datasets))


def latest_silver(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest silver snapshot from the archive or lake at ``root``."""
    return open_layers(spark, root).silver.latest()


def read_monthly_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the monthly analytics table from the archive or lake at ``root``."""
    return open_layers(spark, root).monthly


def register_views(layers: Layers) -> None:
    """Register ``bronze``, ``silver`` and ``quarantine`` temp views for the latest silver date."""
    latest_dates = layers.silver.dates()[-1:]
    for name in ("bronze", "silver", "quarantine"):
        getattr(layers, name).read(*latest_dates).createOrReplaceTempView(name)
