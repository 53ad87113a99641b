"""Idempotent Parquet sinks that are safe against micro-batch replays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from tallyhouse.operators.ranking import top_k_rows_per_group
from tallyhouse.schema import LONG, make_schema
from tallyhouse.sources.files import create_empty_df
from tallyhouse.sources.journal import APPEND
from tallyhouse.sources.snapshots import (
    SnapshotFolder,
    TableSetFolder,
    write_atomically,
)


def batch_name(batch_id: int) -> str:
    """Zero-pad a batch ID so that it sorts lexicographically."""
    return f"{batch_id:012d}"


def append_batch(
    tables: Mapping[SnapshotFolder, DataFrame], date: str, batch_id: int
) -> None:
    """Atomically append to a date in several layers, unless this batch is already committed."""
    origin = batch_name(batch_id)
    if all(
        commit.origin != origin
        for commit in next(iter(tables)).in_force().get(date, [])
    ):
        write_atomically(tables, date, APPEND, origin)


class TieredBatchStore:
    """A set of insert-only tables, stored as runs of batches with tiered compaction.

    Every ``FAN_IN`` batches are compacted into one run, every ``FAN_IN`` such runs into a larger
    run, and so on. Both the number of times a row is rewritten and the number of directories a
    reader opens therefore grow logarithmically with the number of batches.
    """

    FAN_IN = 16

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, StructType]
    ):
        self._runs = TableSetFolder(spark, root, label="batch")
        self._schemas = schemas

    def stored_batches(self) -> int:
        return int(max(self._runs.dates(), default=-1)) + 1

    def read(self, name: str, first_batch: int = 0) -> DataFrame:
        """Read a table, optionally starting from the run that begins at ``first_batch``."""
        active_runs, end_batch = [], self.stored_batches()
        while end_batch > first_batch:
            active_runs.append(batch_name(end_batch - 1))
            end_batch -= self._run_length(end_batch)
        spark = self._runs.spark
        paths = self._runs.complete_paths(*active_runs)
        if not paths:
            return create_empty_df(spark, self._schemas[name])
        return spark.read.schema(self._schemas[name]).parquet(
            *(f"{path}/{name}" for path in paths)
        )

    def append(
        self, tables: Mapping[str, DataFrame], batch_id: int, sorted_by: str
    ) -> None:
        """Write the next batch, compacting earlier runs when due.

        Tables that have the ``sorted_by`` column should already be sorted by it within partitions.
        Compaction preserves that order so that readers can use it for data skipping.
        """
        first_batch = batch_id + 1 - self._run_length(batch_id + 1)

        def build_run(name: str, df: DataFrame) -> DataFrame:
            if first_batch == batch_id:
                return df
            df = df.unionByName(self.read(name, first_batch))
            sort_columns = sorted_by, df.columns[0]
            return (
                df.sort(*sort_columns)
                if sorted_by in df.columns
                else df.hint("rebalance")
            )

        self._runs.write(
            batch_name(batch_id),
            {name: build_run(name, df) for name, df in tables.items()},
        )

    def _run_length(self, end_batch: int) -> int:
        """Return the number of batches in the run that ends at ``end_batch`` (exclusive)."""
        length = 1
        while end_batch % (length * self.FAN_IN) == 0:
            length *= self.FAN_IN
        return length


class UpsertTable:
    """A merge-on-read table with one row per key, stored as one directory of changes per batch.

    Reads return each key's row with the highest ``newest_by`` values, breaking ties by the latest
    batch. Every ``COMPACT_EVERY`` batches the full table is rewritten, so a reader opens at most
    that many directories and older ones can be expired.
    """

    COMPACT_EVERY = 16

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        self._columns = schema.names
        self._keys = keys
        self._precedence = [*newest_by, "_batch"]
        log_schema = StructType([*schema, *make_schema(_batch=LONG)])
        self._log = SnapshotFolder(spark, root, log_schema, label="batch")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        df = changes.select(
            *self._columns, lit(batch_id).cast("bigint").alias("_batch")
        )
        if batch_id > 0 and batch_id % self.COMPACT_EVERY == 0:
            df = self._winners(df.unionByName(self._rows_through(batch_id - 1)))
        self._log.write(batch_name(batch_id), df)

    def read(self) -> DataFrame:
        last_batch = int(max(self._log.dates(), default=0))
        return self._winners(self._rows_through(last_batch)).drop("_batch")

    def _rows_through(self, last_batch: int) -> DataFrame:
        return self._log.read(
            *map(
                batch_name,
                range(last_batch - last_batch % self.COMPACT_EVERY, last_batch + 1),
            )
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        order_by = [desc(name) for name in self._precedence]
        return top_k_rows_per_group(df, self._keys, order_by, 1).drop("position")
