"""Streaming jobs that load the lake layers, reusing the batch jobs' rules and transformations."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, octet_length, when

from tallyhouse.functions.numbers import MEBIBYTE, sum_across_months
from tallyhouse.history.vault import hub_keys, new_link_years
from tallyhouse.operators.balance import (
    rebalance_if_skewed,
    estimate_partitions_by_weight,
)
from tallyhouse.operators.joins import filter_new_records
from tallyhouse.operators.reshape import stack, filter_not_null
from tallyhouse.plans.bronze import (
    validate_files,
    extract_extra_values,
    stamp_lineage,
    parse_wide_rows,
)
from tallyhouse.plans.silver import load_summary, to_silver
from tallyhouse.schema import BRONZE_SCHEMA, INT, LONG, SNAPSHOT_DATE, TEXT, make_schema
from tallyhouse.session import run_in_parallel, resolve_utc_time
from tallyhouse.sources.delimited import files_to_chunks
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.scratch import pin, stored_meanwhile
from tallyhouse.sources.snapshots import SnapshotFolder, SnapshotTable
from tallyhouse.streaming.counts import (
    pack_batch,
    key_range,
    unpack_months_with_keys,
    get_new_satellite_rows,
    distinct_periods_by,
)
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.sinks import TieredBatchStore, append_batch, batch_name
from tallyhouse.vault.model import (
    AUDIT_COLUMN_MAP,
    HUBS,
    LINK,
    LINK_KEY,
    LINKED_KEYS,
    MUNICIPALITY_HUB,
    PERIOD_HUB,
    SATELLITE,
)
from tallyhouse.vault.years import LINK_YEAR_KEY

# Minimum amount of CSV data that justifies the overhead of a task.
LEAST_TASK_BYTES = 4 * MEBIBYTE

LOAD_LOG_SCHEMA = make_schema(
    file_id=LONG,
    ingestion_date=TEXT,
    status=TEXT,
    bronze_rows=LONG,
    null_cells=LONG,
    total=LONG,
    reason=TEXT,
)


class BronzeLoader(StreamJob):
    """Load a stream of raw files (rows with a ``content`` column) into the bronze layer.

    Each file is written under its ingestion date and logged whether or not it loads. ``manifests``
    is called with each micro-batch's dates, so manifests added while the stream runs are picked up.
    Dates already written by a batch job are not modified; their files are logged as ``skipped``.
    """

    def __init__(self, lake: Lake, manifests: Callable[..., DataFrame]):
        super().__init__(lake.spark, lake.folder("streams/bronze"))
        self.lake = lake
        self.manifests = manifests
        self.log = SnapshotFolder(
            self.spark, f"{self.root}/load_log", LOAD_LOG_SCHEMA, label="batch"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        num_partitions = estimate_partitions_by_weight(
            batch_df, octet_length("content"), LEAST_TASK_BYTES
        )
        self._load(batch_df, files_to_chunks(batch_df), batch_id, num_partitions)

    def _load(
        self,
        files: DataFrame,
        chunks: DataFrame,
        batch_id: int,
        num_partitions: int = 0,
    ) -> None:
        dates = SnapshotTable(files, date_column="ingestion_date").dates()
        load_time = resolve_utc_time()
        batch_job_dates = self.lake.bronze.written_whole()
        status = when(col("ingestion_date").isin(batch_job_dates), "skipped").otherwise(
            col("status")
        )
        file_statuses = pin(
            validate_files(chunks, self.manifests(*dates)).withColumn("status", status)
        )
        parsed_df = pin(parse_wide_rows(chunks, file_statuses, num_partitions))

        bronze = SnapshotTable(
            stamp_lineage(parsed_df, load_time).select(*BRONZE_SCHEMA.names)
        )
        extras = extract_extra_values(chunks, file_statuses, load_time)
        extras = SnapshotTable(
            extras.withColumn("file_id", col("file_id").cast("string"))
        )

        def append_partition(date: str) -> None:
            tables = {
                self.lake.bronze: bronze.read(date),
                self.lake.extras: extras.read(date),
            }
            append_batch(tables, date, batch_id)

        run_in_parallel(
            self.spark,
            (
                partial(append_partition, date)
                for date in dates
                if date not in batch_job_dates
            ),
        )
        file_stats = parsed_df.groupBy("file_id").agg(
            count("*").alias("bronze_rows"),
            F.sum(sum_across_months("{cell} IS NULL")).alias("null_cells"),
            F.sum(sum_across_months("{cell}")).alias("total"),
        )
        log_df = file_statuses.join(file_stats, "file_id", "left").fillna(
            0, file_stats.columns[1:]
        )
        self.log.write(batch_name(batch_id), log_df.select(*LOAD_LOG_SCHEMA.names))

    def result(self) -> DataFrame:
        """Return the load log."""
        return self.log.read_all()


class RawZoneLoader(BronzeLoader):
    """A ``BronzeLoader`` for ``lake.raw.arrivals()`` that reads files in chunks."""

    def __init__(self, lake: Lake):
        super().__init__(lake, lake.raw.manifests)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Empty files trigger a micro-batch but produce no rows, so get them from the file listing.
        previous_log = self.log.read(
            *(name for name in self.log.dates() if name < batch_name(batch_id))
        )
        logged_ids = previous_log.filter("bronze_rows = 0").selectExpr(
            "string(file_id) AS file_id"
        )
        new_empty_files = self.lake.raw.empty_files().join(
            logged_ids, "file_id", "anti"
        )
        files = pin(batch_df.unionByName(new_empty_files))
        self._load(files, self.lake.raw.passages(files), batch_id)


class SilverLoader(StreamJob):
    """Load a stream of bronze rows into silver and quarantine, committing to both atomically.

    Skips the dates in ``skip`` and any date already written by a batch job.
    """

    def __init__(self, lake: Lake, skip: Collection[str] = ()):
        super().__init__(lake.spark, lake.folder("streams/silver"))
        self.lake = lake
        self.skip = list(skip)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(~col(SNAPSHOT_DATE).isin(self.skip))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshots = SnapshotTable(batch_df)

        def append_partition(date: str) -> None:
            silver, quarantine = to_silver(rebalance_if_skewed(snapshots.read(date)))
            tables = {self.lake.silver: silver, self.lake.quarantine: quarantine}
            append_batch(tables, date, batch_id)

        dates = set(snapshots.dates()) - self.lake.silver.written_whole()
        run_in_parallel(
            self.spark, (partial(append_partition, date) for date in dates), width=4
        )

    def result(self) -> DataFrame:
        """Summarize the stream's output by date, state and month."""
        dates = set(self.lake.silver.dates()) - self.lake.silver.written_whole()
        outputs = self.lake.silver.read(*dates), self.lake.quarantine.read(*dates)
        return load_summary(*outputs, ["entidad", "anio", "mes"])


class VaultLoader(StreamJob):
    """Load a stream of silver rows into an insert-only vault, committing all six tables atomically.

    Keys are deduplicated against the stored tables, since tracking them in streaming state would
    duplicate the link. The link and satellite are sorted by ``key_range``, so each micro-batch
    reads only the ranges that its rows fall in.
    """

    _AUDIT = dict.fromkeys(AUDIT_COLUMN_MAP.values(), TEXT)
    _HUB = make_schema(hashkey=TEXT, business_key=TEXT, **_AUDIT)
    _COUNT = {LINK_KEY: TEXT, "ingestion_date": TEXT, "cantidad": LONG}

    # The hash key must be the first column of each table.
    SCHEMAS = {
        **dict.fromkeys((hub.name for hub in HUBS), _HUB),
        LINK: make_schema(
            **dict.fromkeys((LINK_KEY, *LINKED_KEYS, "anio_mes"), TEXT),
            **_AUDIT,
            key_range=INT,
        ),
        SATELLITE: make_schema(
            **_COUNT, key_range=INT, **_AUDIT, hashdiff=TEXT, year_hash=LONG
        ),
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.runs = TieredBatchStore(spark, f"{self.root}/vault", self.SCHEMAS)

    def table(self, name: str) -> DataFrame:
        """Read all stored rows of one of the six vault tables."""
        return self.runs.read(name)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        key_columns = (column for hub in HUBS for column in hub.key_columns)
        return stream_df.select(
            *key_columns, "cantidad", *AUDIT_COLUMN_MAP, SNAPSHOT_DATE
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= self.runs.stored_batches():
            with stored_meanwhile(pack_batch(batch_df)) as yearly_df:
                self.runs.append(
                    self._unseen_in(yearly_df), batch_id, sorted_by="key_range"
                )

    def unseen_rows(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return the new rows that a micro-batch would insert, keyed by table name."""
        return self._unseen_in(pack_batch(batch_df))

    def _unseen_in(self, yearly_df: DataFrame) -> dict[str, DataFrame]:
        link = self.table(LINK)
        satellite = self.table(SATELLITE)
        keyed_df = filter_not_null(yearly_df, *LINK_YEAR_KEY)
        if self.runs.stored_batches():
            batch_keys = distinct_periods_by(
                keyed_df, MUNICIPALITY_HUB.hashkey, "ingestion_date"
            )
            key_ranges, dates = batch_keys.agg(
                *map(collect_set, (key_range(), "ingestion_date"))
            ).head()
            range_filter = f"key_range IN ({', '.join(map(str, key_ranges or [-1]))})"
            link = link.filter(range_filter)
            satellite = satellite.filter(range_filter).filter(
                col("ingestion_date").isin(dates)
            )

        periods = distinct_periods_by(yearly_df, *AUDIT_COLUMN_MAP)
        hubs = {
            hub.name: hub_keys(periods if hub is PERIOD_HUB else yearly_df, hub)
            for hub in HUBS
        }
        # Deduplicate releases that cover the same months, keeping the minimum of each audit column.
        link_groups = keyed_df.groupBy(*LINK_YEAR_KEY, "_dozen", "_filled")
        candidate_links = link_groups.agg(
            *(F.min(column).alias(column) for column in AUDIT_COLUMN_MAP)
        )
        new_rows = {
            **{
                name: filter_new_records(df, self.table(name), ["hashkey"])
                for name, df in hubs.items()
            },
            LINK: unpack_months_with_keys(new_link_years(candidate_links, link)),
            SATELLITE: get_new_satellite_rows(yearly_df, satellite),
        }
        return {
            name: df.select(*self.SCHEMAS[name].names) for name, df in new_rows.items()
        }

    def result(self) -> DataFrame:
        """Return each table's row count and its minimum and maximum hash key."""
        return stack(
            self.table(name).agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                F.min(key_field.name).alias("min_hashkey"),
                F.max(key_field.name).alias("max_hashkey"),
            )
            for name, (key_field, *_) in self.SCHEMAS.items()
        )
