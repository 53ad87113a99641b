"""Data layers stored as one snapshot per ingestion date.

Every release is a full copy of the data, identified by its ingestion date. Snapshots overlap, so
jobs read one or compare several, but never sum across them. Dates are compared as strings.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Lock
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.errors import SnapshotNotFound
from tallyhouse.operators.reshape import require_columns
from tallyhouse.schema import SNAPSHOT_DATE
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.files import (
    HadoopFolder,
    create_empty_df,
    write_table,
    write_tables,
)
from tallyhouse.sources.journal import APPEND, REPLACE, WITHDRAW, Journal, JournalEntry


class DatedStore(ABC):
    """Base class for stores with one snapshot per ingestion date."""

    name: str

    @abstractmethod
    def dates(self) -> list[str]:
        """Return the dates of the complete snapshots, oldest first."""

    def resolve(self, date: str | None = None) -> str:
        """Return ``date``, defaulting to the latest. Raise if it has no complete snapshot."""
        dates = self.dates()
        if not dates:
            raise SnapshotNotFound(f"{self.name} has no complete snapshot.")
        if date is not None and date not in dates:
            raise SnapshotNotFound(f"{self.name} has no complete snapshot of {date}.")
        return dates[-1] if date is None else date


class SnapshotReader(DatedStore):
    """Storage-independent read interface for a single-table layer."""

    @abstractmethod
    def read(self, *dates: str) -> DataFrame:
        """Read the snapshots for these dates. Missing dates are skipped, with no fallback."""

    @abstractmethod
    def versions(self) -> dict[str, str]:
        """Map each date to a version string that changes whenever the snapshot's rows do."""

    def read_all(self) -> DataFrame:
        """Read all snapshots."""
        return self.read(*self.dates())

    def latest(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if there is none."""
        return self.read(*self.dates()[-1:])

    def previous(self) -> DataFrame:
        """Read the second-latest snapshot, or return an empty DataFrame if there is none."""
        return self.read(*self.dates()[-2:-1])


class SnapshotTable(SnapshotReader):
    """A layer stored as a single table with a snapshot date column.

    A snapshot's version is a hash of its rows, restricted to the ``telling`` columns if given.
    """

    def __init__(
        self,
        rows: DataFrame,
        name: str = "The table",
        date_column: str = SNAPSHOT_DATE,
        telling: Sequence[str] = ("*",),
    ):
        self.name = name
        self._rows = rows
        self._date_column = date_column
        self._telling = telling
        self._dates: list[str] | None = None
        self._lock = Lock()

    def dates(self) -> list[str]:
        # Cached across jobs. Safe to collect at any table size: one short value per release.
        with self._lock:
            if self._dates is None:
                dates_df = require_columns(self._rows, [self._date_column]).select(
                    self._date_column
                )
                self._dates = [date for (date,) in dates_df.distinct().collect()]
        return sorted(self._dates)

    def versions(self) -> dict[str, str]:
        hashes_df = self._rows.select(
            self._date_column, xxhash64(*self._telling).alias("digest")
        )
        # Per-row decimal addition is slow, so sum the hash in three bit slices to avoid overflow.
        mask = 2**21 - 1
        bit_slices = {
            0: f"digest & {mask}",
            21: f"(digest >> 21) & {mask}",
            42: "digest >> 42",
        }
        sum_exprs = (
            f"CAST(sum({bits}) AS DECIMAL(20, 0)) * {2**shift}"
            for shift, bits in bit_slices.items()
        )
        checksum = expr(f"string({' + '.join(sum_exprs)})")
        return dict(hashes_df.groupBy(self._date_column).agg(checksum).collect())

    def read(self, *dates: str) -> DataFrame:
        return self._rows.filter(col(self._date_column).isin(*dates))

    def read_all(self) -> DataFrame:
        return self._rows


class DatedFolders(DatedStore):
    """One ``ingestion_date=DATE`` folder per snapshot."""

    def __init__(self, spark: SparkSession, root: str, label: str = "ingestion_date"):
        self.spark = spark
        self.root = self.name = root.rstrip("/")
        self.label = label

    @abstractmethod
    def published(self) -> dict[str, int]:
        """Map each complete snapshot's date to its completion time in epoch milliseconds."""

    def dates(self) -> list[str]:
        return sorted(self.published())

    def versions(self) -> dict[str, str]:
        return {
            date: str(completed_at) for date, completed_at in self.published().items()
        }

    def path(self, date: str) -> str:
        """Return the partition path for ``date``."""
        return f"{self.root}/{self.folder_name(date)}"

    def folder_name(self, date: str) -> str:
        return f"{self.label}={quote(date, safe='')}"

    def folders(self) -> dict[str, int]:
        """Map each date to its partition's modification time, including incomplete partitions."""
        entries = HadoopFolder(self.spark, self.root).entries(f"{self.label}=*")
        return {
            unquote(entry.name.partition("=")[2]): entry.modified for entry in entries
        }


class VersionedFolders(DatedFolders):
    """Date partitions with immutable, versioned writes.

    Each write goes to a new ``version=N`` directory under its date and is committed by a journal
    entry. Until then, or if the write fails, readers see the previous state. A date with no journal
    entries was written externally, and is visible if its directory has a committed Spark write.
    """

    FOREIGN_FILES = "*.parquet"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        label: str = "ingestion_date",
        beside: "VersionedFolders | None" = None,
        role: str = "main",
    ):
        super().__init__(spark, root, label)
        self.journal = (
            beside.journal if beside else Journal(spark, f"{self.root}/_status")
        )
        self.role = role

    def in_force(self, until: int | None = None) -> dict[str, list[JournalEntry]]:
        """Return the active journal entries per date, optionally as of journal position ``until``.

        Withdrawn dates map to an empty list.
        """
        state = {}
        for entry in self.journal.notes():
            if self.role in entry.layers and (until is None or entry.version <= until):
                prior_entries = (
                    state.get(entry.date, []) if entry.action == APPEND else []
                )
                state[entry.date] = (
                    [] if entry.action == WITHDRAW else [*prior_entries, entry]
                )
        return state

    def published(self) -> dict[str, int]:
        state = self.in_force()
        return self._foreign(state) | {
            date: entries[-1].written for date, entries in state.items() if entries
        }

    def versions(self) -> dict[str, str]:
        state = self.in_force()
        journal_versions = {
            date: entries[-1].version for date, entries in state.items() if entries
        }
        return {
            date: str(version)
            for date, version in (self._foreign(state) | journal_versions).items()
        }

    def origins(self) -> dict[str, str]:
        """Map each date to the source lineage recorded by its latest write."""
        state = self.in_force()
        journal_origins = {
            date: entries[-1].origin for date, entries in state.items() if entries
        }
        return dict.fromkeys(self._foreign(state), "") | journal_origins

    def written_whole(self) -> set[str]:
        """Return the dates written in full by a batch job rather than incrementally by a stream."""
        state = self.in_force()
        replaced_dates = (
            date
            for date, entries in state.items()
            if entries and entries[0].action == REPLACE
        )
        return {*self._foreign(state), *replaced_dates}

    def complete_paths(self, *dates: str, until: int | None = None) -> list[str]:
        """Return the data directories of the complete snapshots among ``dates``."""
        state = self.in_force(until)
        entries = (entry for date in sorted({*dates}) for entry in state.get(date, []))
        external_partitions = {} if state.keys() >= {*dates} else self._foreign(state)
        return [
            *(self.version_path(entry.date, entry.version) for entry in entries),
            *(self.path(date) for date in sorted(external_partitions) if date in dates),
        ]

    def version_path(self, date: str, version: int) -> str:
        return f"{self.path(date)}/version={version}"

    def withdraw(self, date: str) -> None:
        """Hide a snapshot from readers until it is written again."""
        self.journal.add(
            JournalEntry(self.journal.position() + 1, date, WITHDRAW, (self.role,))
        )

    def _foreign(self, journal_dates: Collection[str]) -> dict[str, int]:
        def is_committed(folder: HadoopFolder) -> bool:
            return folder.holds(self.FOREIGN_FILES) and not folder.holds("_temporary")

        return {
            date: modified_at
            for date, modified_at in self.folders().items()
            if date not in journal_dates
            and is_committed(HadoopFolder(self.spark, self.path(date)))
        }


@contextmanager
def new_version(
    layers: Sequence[VersionedFolders],
    date: str,
    action: str = REPLACE,
    origin: str = "",
) -> Iterator[list[str]]:
    """Yield a new version path per layer, and commit all to their shared journal on success."""
    (journal,) = {layer.journal for layer in layers}
    # Failed writes leave a version directory without a journal entry, so check both.
    listings = (
        HadoopFolder(layer.spark, layer.path(date)).entries("version=*")
        for layer in layers
    )
    existing_versions = (
        int(entry.name.partition("=")[2]) for entries in listings for entry in entries
    )
    version = 1 + max(journal.position(), 0, *existing_versions)
    yield [layer.version_path(date, version) for layer in layers]
    journal.add(
        JournalEntry(
            version, date, action, tuple(layer.role for layer in layers), origin
        )
    )


class SnapshotFolder(VersionedFolders, SnapshotReader):
    """Date-partitioned ZSTD Parquet snapshots. Missing snapshots read as empty with ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, **options):
        super().__init__(spark, root, **options)
        self.schema = schema

    def read(self, *dates: str, until: int | None = None) -> DataFrame:
        paths = self.complete_paths(*dates, until=until)
        if not paths:
            return create_empty_df(self.spark, self.schema)
        # An externally written partition may also contain an uncommitted version directory.
        partition_paths = set(map(self.path, dates))
        paths = (
            f"{path}/{self.FOREIGN_FILES}" if path in partition_paths else path
            for path in paths
        )
        # Disable partition discovery so that a stored ingestion_date column remains a string.
        return self.spark.read.parquet(*paths, recursiveFileLookup=True)

    def write(self, date: str, rows: DataFrame, origin: str = "") -> DataFrame:
        """Replace one snapshot, even if ``rows`` is empty, and read it back."""
        return write_atomically({self: rows}, date, origin=origin)[0]


def write_atomically(
    tables: Mapping[SnapshotFolder, DataFrame],
    date: str,
    action: str = REPLACE,
    origin: str = "",
) -> list[DataFrame]:
    """Write to several layers that share a journal in a single atomic commit."""
    with new_version(list(tables), date, action, origin) as paths:
        jobs = [
            partial(write_table, *write_args)
            for write_args in zip(tables.values(), paths)
        ]
        return run_in_parallel(next(iter(tables)).spark, jobs)


class TableSetFolder(VersionedFolders):
    """Snapshots of several Parquet tables, each complete only once all its tables are written."""

    FOREIGN_FILES = "*/_SUCCESS"

    def location(self, date: str | None = None) -> str:
        """Return the directory of a complete snapshot's tables, defaulting to the latest."""
        return self.complete_paths(self.resolve(date))[0]

    def read(self, date: str | None = None) -> dict[str, DataFrame]:
        """Read the tables in a complete snapshot, keyed by name."""
        path = self.location(date)
        names = [
            entry.name for entry in HadoopFolder(self.spark, path).entries("[a-z]*")
        ]
        names = [name for name in names if not name.startswith("version=")]
        jobs = (partial(self.spark.read.parquet, f"{path}/{name}") for name in names)
        return dict(zip(names, run_in_parallel(self.spark, jobs)))

    def write(self, date: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace one snapshot with these tables and read them back."""
        with new_version([self], date) as (path,):
            return write_tables(tables, path)


def copy_snapshots(source: SnapshotReader, target: SnapshotFolder) -> None:
    """Copy each snapshot from ``source`` to the same date in ``target``."""
    jobs = [partial(target.write, date, source.read(date)) for date in source.dates()]
    run_in_parallel(target.spark, jobs)
