"""File and Parquet table I/O on any file system accessible to the cluster."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, count, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyhouse.functions.columns import ColumnLike, quoted
from tallyhouse.functions.numbers import bytes_to_mib
from tallyhouse.operators.reshape import stack
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.task_files import TaskFolder

# A row group is read by one task, and at two bytes per row a default-sized one would hold 60M rows.
ROW_GROUP_ROWS = 500_000

MAX_LISTED_ROWS = 10_000


class FileEntry(NamedTuple):
    """An entry in a folder listing. ``modified`` is in epoch milliseconds."""

    name: str
    size: int
    modified: int


class HadoopFolder:
    """Metadata operations on one folder, through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def entries(self, pattern: str = "*") -> list[FileEntry]:
        """List the entries whose relative path matches a glob pattern."""
        return [
            FileEntry(
                status.getPath().getName(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._glob(pattern)
        ]

    def holds(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return len(self._glob(pattern)) > 0

    def size(self) -> int:
        """Return the folder's total size in bytes, including subfolders."""
        return self._fs.getContentSummary(self._path).getLength()

    def put(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._fs.create(self._new_path(self._path, name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def make_temporary(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def made_meanwhile(self) -> Iterator[None]:
        """Create the folder, which must not exist, and delete it when the context exits."""
        self.make_temporary()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)
            self._fs.cancelDeleteOnExit(self._path)

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._new_path(self._path, pattern)) or []


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema
    )
    return spark.range(1).selectExpr(*columns).limit(0)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write an unpartitioned ZSTD Parquet table to a new folder and read it back."""
    writer = df.write.option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
    writer.parquet(path, mode="errorifexists", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``<root>/<name>``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    jobs = (partial(write_table, df, f"{root}/{name}") for name, df in tables.items())
    return dict(zip(tables, run_in_parallel(spark, jobs)))


def table_inventory(
    tables: Mapping[str, DataFrame], path: Callable[[str], str]
) -> DataFrame:
    """Return each table's ``row_count`` and ``size_mb``; ``path`` maps a name to its location."""
    return stack(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            bytes_to_mib(lit(HadoopFolder(df.sparkSession, path(name)).size())).alias(
                "size_mb"
            ),
        )
        for name, df in tables.items()
    )


def resolve_task_folder(spark: SparkSession, path: str) -> TaskFolder:
    """Resolve ``path`` to a ``TaskFolder`` with a fully qualified URI that executors can use."""
    return TaskFolder(HadoopFolder(spark, path).uri.replace("s3a://", "s3://", 1))


def list_files(
    spark: SparkSession, root: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """List the relative ``path``, ``size`` and ``modified`` time of the files under ``root``.

    Empty files are included. Each subfolder is listed in a separate task.
    """
    folder = resolve_task_folder(spark, root)
    schema = pa.schema(
        {"path": pa.string(), "size": pa.int64(), "modified": pa.timestamp("us", "UTC")}
    )

    def list_subfolders(batches):
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            for entries in batched(folder.listing(subfolders[index]), MAX_LISTED_ROWS):
                yield pa.RecordBatch.from_pylist(entries, schema)

    indices_df = spark.range(len(subfolders), numPartitions=max(len(subfolders), 1))
    return indices_df.mapInArrow(
        list_subfolders, "path string, size bigint, modified timestamp"
    )


def apply_file_udf(func: Callable, return_type: DataType, *args: ColumnLike) -> Column:
    """Apply a file-processing function to each row through a batched Arrow UDF."""
    arrow_type = to_arrow_type(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    return arrow_udf(process_batch, return_type)(*args)


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's ``content`` bytes to its ``path`` under ``root``, from the executors.

    Each file is written atomically, so task retries and speculative execution are safe.
    """
    target_folder = resolve_task_folder(files_df.sparkSession, root)

    def write_file(path: pa.Scalar, content: pa.Scalar) -> None:
        with target_folder.create(path.as_py()) as stream:
            stream.write(content.as_buffer())

    _run_on_executors(files_df.select("path", "content"), write_file)


def copy_files(files_df: DataFrame, source_root: str, target_root: str) -> None:
    """Like ``write_files``, but stream each row's ``source`` file from ``source_root``."""
    source_folder, target_folder = (
        resolve_task_folder(files_df.sparkSession, path)
        for path in (source_root, target_root)
    )

    def copy_file(source: pa.Scalar, path: pa.Scalar) -> None:
        source_folder.copy(source.as_py(), target_folder, path.as_py())

    _run_on_executors(files_df.select("source", "path"), copy_file)


def _run_on_executors(df: DataFrame, process_row: Callable[..., None]) -> None:
    def process_partition(batches):
        for batch in batches:
            for row in zip(*batch.columns):
                process_row(*row)
            yield pa.record_batch({"rows": [len(batch)]})

    df.mapInArrow(process_partition, "rows bigint").write.format("noop").mode(
        "append"
    ).save()
