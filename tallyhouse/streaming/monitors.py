"""Streaming aggregations that keep a stored table up to date.

The state store holds one row per file, or per geographic state, year and release, so it grows with
the number of releases rather than the number of input rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, inline, struct
from pyspark.sql.types import StructType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.quality.checks import ROW_VIOLATION_CONDITIONS, status
from tallyhouse.schema import BYTE, LONG, MONTHS, SNAPSHOT_DATE, TEXT, make_schema
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.manifests import with_size_and_checksum
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.sinks import UpsertTable


class Monitor(StreamJob):
    """Upsert each micro-batch's updated aggregates into a table with ``schema``, keyed by ``keys``.

    ``state_stores`` sets the number of state store partitions. It cannot change after the first
    start, and every micro-batch writes to all of them. It defaults to the session's shuffle
    partition count, which is tuned for batch jobs and is usually far more than this state needs.
    """

    output_mode = "update"
    schema: StructType
    keys: tuple[str, ...]
    newest_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, root: str, state_stores: int | None = None):
        super().__init__(spark, root)
        self.state_stores = state_stores
        table_path = f"{self.root}/table"
        self.table = UpsertTable(
            spark, table_path, self.schema, self.keys, self.newest_by
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with shuffle_partitions(self.spark, self.state_stores):
            return super().start(stream_df, trigger_interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class FileVersionMonitor(Monitor):
    """Track the distinct versions of each file by checksum. Repeated downloads add no rows."""

    keys = ("raw_filename", "file_sha256")
    schema = make_schema(
        raw_filename=TEXT,
        file_sha256=TEXT,
        file_size_bytes=LONG,
        fetches=LONG,
        first_download_id=LONG,
        first_fetched_at=TimestampType(),
        last_fetched_at=TimestampType(),
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        first_fetch = F.min(struct("fetched_at", "download_id"))
        return (
            with_size_and_checksum(stream_df)
            .groupBy(*self.keys, "file_size_bytes")
            .agg(
                count("*").alias("fetches"),
                first_fetch["download_id"].alias("first_download_id"),
                first_fetch["fetched_at"].alias("first_fetched_at"),
                F.max("fetched_at").alias("last_fetched_at"),
            )
        )


class FileQualityMonitor(Monitor):
    """Count the silver rows that violate each row-level quality rule, per source file."""

    keys = ("ingestion_date", "source_file")
    schema = make_schema(
        **dict.fromkeys(keys, TEXT),
        row_count=LONG,
        **dict.fromkeys(ROW_VIOLATION_CONDITIONS, LONG),
        status=TEXT,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        key_columns = {
            "ingestion_date": col(SNAPSHOT_DATE),
            "source_file": col("_source_file"),
        }
        violation_counts = (
            stream_df.withColumns(key_columns)
            .groupBy(*self.keys)
            .agg(
                count("*").alias("row_count"),
                *(
                    expr(f"count_if({condition}) AS {name}")
                    for name, condition in ROW_VIOLATION_CONDITIONS.items()
                ),
            )
        )
        return violation_counts.withColumn(
            "status", status(greatest(*ROW_VIOLATION_CONDITIONS) == 0)
        )


class StateMonthTotalsMonitor(Monitor):
    """Maintain monthly totals per state from bronze, using the latest release to report each month.

    Releases are aggregated separately, so late rows from an old release never affect a newer total.
    """

    keys = ("clave_entidad", "anio", "mes")
    newest_by = ("ingestion_date",)
    schema = make_schema(
        clave_entidad=LONG,
        anio=LONG,
        mes=BYTE,
        ingestion_date=TEXT,
        cells=LONG,
        total=LONG,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        month_structs = ", ".join(
            f"struct({month_number}Y AS mes, count_if({month} >= 0) AS cells,"
            f" sum(greatest({month}, 0)) AS total)"
            for month_number, month in enumerate(MONTHS, start=1)
        )
        yearly_df = (
            stream_df.filter("clave_ent IS NOT NULL AND ano IS NOT NULL")
            .groupBy("clave_ent", "ano", SNAPSHOT_DATE)
            .agg(expr(f"array({month_structs})"))
            .toDF("clave_entidad", "anio", "ingestion_date", "months")
        )
        return (
            yearly_df.select("*", inline("months")).filter("cells > 0").drop("months")
        )
