"""The raw zone: unmodified source files and their manifests, partitioned by ingestion date."""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    get_json_object,
    left,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    translate,
    try_url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, BooleanType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.functions.columns import ColumnLike
from tallyhouse.functions.numbers import MEBIBYTE, bytes_to_mib, total
from tallyhouse.schema import INT, LONG, TEXT, make_schema
from tallyhouse.sources.blocks import find_split_offsets, summarize_block
from tallyhouse.sources.delimited import ENCODING, files_to_chunks
from tallyhouse.sources.files import (
    HadoopFolder,
    list_files,
    apply_file_udf,
    resolve_task_folder,
)
from tallyhouse.sources.manifests import with_size_and_checksum
from tallyhouse.sources.scratch import pin
from tallyhouse.sources.snapshots import DatedFolders, SnapshotReader, SnapshotTable

log = logging.getLogger(__name__)

FILE_KEY = ("file_id", "ingestion_date", "raw_filename")

# A sidecar manifest is named after its file. The fallback is a directory manifest naming the file.
MANIFEST_SUFFIX = ".manifest.json"
FOLDER_MANIFEST = "metadata.json"

BLOCK_BYTES = 4 * MEBIBYTE
# Target input size per task, and the estimated cost of opening a file in equivalent bytes read.
BYTES_PER_TASK = 16 * MEBIBYTE
FILE_OPEN_COST_BYTES = 4096
LEAST_TASK_BYTES = MEBIBYTE // 4

# Spark stores a record as a single value. Longer records are assumed to have an unclosed quote.
MOST_RECORD_BYTES = 256 * MEBIBYTE

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_IS_DATA_FILE = "NOT endswith(file_id, '.json')"
_BLOCK_SUMMARY_SCHEMA = make_schema(
    blank=BooleanType(), exits=ArrayType(INT), ends=ArrayType(LONG)
)
_BYTE_RANGE_SCHEMA = make_schema(
    file_id=TEXT,
    part=LONG,
    is_last=BooleanType(),
    incomplete=BooleanType(),
    start=LONG,
    stop=LONG,
)


@dataclass(frozen=True)
class RawRelease:
    """The CSV text chunks and manifests (``file_id``, ``body``) for one ingestion date."""

    date: str
    passages: DataFrame
    manifests: DataFrame


class RawTable(SnapshotTable):
    """Raw files stored as rows with a ``content`` column, read the same way as a ``RawFolder``."""

    def passages(self, files_df: DataFrame) -> DataFrame:
        return files_to_chunks(files_df)

    def measured(self, files_df: DataFrame) -> DataFrame:
        return with_size_and_checksum(files_df).drop("content")


class RawFolder(DatedFolders, SnapshotReader):
    """Date-partitioned raw files of any size. ``file_id`` is the path relative to the root.

    Files are added to a partition in place. Its marker in ``_status/`` is empty during the write
    and readers skip that date, so an interrupted ingestion is never read as a complete release.
    A partition without a marker was written externally and is treated as complete.
    """

    def published(self) -> dict[str, int]:
        # Markers are written before their partitions, so list them second to avoid missing any.
        partitions, completion_times = self.folders(), {}
        markers = {marker.name: marker for marker in self._status().entries()}
        for date, modified_at in partitions.items():
            marker = markers.get(self.folder_name(date))
            if marker is None or marker.size > 0:
                completion_times[date] = marker.modified if marker else modified_at
        return completion_times

    @contextmanager
    def publishing(self, *dates: str) -> Iterator[None]:
        """Hide these dates from readers while files are added, and publish them only on success."""
        for date in dates:
            self._status().put(self.folder_name(date), "")
        yield
        for date in dates:
            self._status().put(self.folder_name(date), "complete\n")

    def read(self, *dates: str) -> DataFrame:
        """List the published data files for these dates, each with its ``size``."""
        return self.listing(*set(dates) & set(self.dates())).where(_IS_DATA_FILE)

    def listing(self, *dates: str) -> DataFrame:
        """List all files in these date partitions, even if ingestion is still in progress."""
        files_df = list_files(
            self.spark, self.root, sorted(map(self.folder_name, dates))
        )
        return _with_file_key(pin(files_df.selectExpr("path AS file_id", "size")))

    def measured(self, files_df: DataFrame) -> DataFrame:
        """Add each file's size and checksum, reading the file as a stream."""
        return with_stored_size_and_checksum(files_df, self.root, "file_id").drop(
            "size"
        )

    def passages(self, files_df: DataFrame) -> DataFrame:
        """Split files into roughly block-sized text chunks, each read by the task that uses it."""
        folder = resolve_task_folder(self.spark, self.root)
        num_tasks, max_file_size = _estimate_workload(files_df)
        small_files_df = files_df.where(col("size") <= BLOCK_BYTES)
        ranges_df = small_files_df.selectExpr(
            "file_id", "0L", "true", "false", "0L", "size"
        )
        if max_file_size > BLOCK_BYTES:
            ranges_df = ranges_df.union(
                self._cut(files_df.where(col("size") > BLOCK_BYTES), num_tasks)
            )
        content = apply_file_udf(folder.read, BinaryType(), "file_id", "start", "stop")
        repartitioned_df = _with_file_key(
            ranges_df.toDF(*_BYTE_RANGE_SCHEMA.names).repartition(num_tasks)
        )
        return repartitioned_df.withColumn("text", decode(content, ENCODING)).drop(
            "start", "stop"
        )

    def manifests(self, *dates: str) -> DataFrame:
        """Read each manifest ``body`` for these dates, keyed by its data file's ``file_id``."""
        return self._manifests(self.listing(*dates))

    def release(self, date: str | None = None) -> RawRelease:
        """Return the unparsed release for ``date``, defaulting to the latest."""
        date = self.resolve(date)
        files_df = self.listing(date)
        return RawRelease(
            date,
            self.passages(files_df.where(_IS_DATA_FILE)),
            self._manifests(files_df),
        )

    def arrivals(self, files_per_batch: int = 1000) -> DataFrame:
        """Stream the names and sizes of incoming data files. Empty files produce no rows."""
        options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
        stream_df = self.spark.readStream.load(
            self.root, "binaryFile", _BINARY_FILE_SCHEMA, **options
        )
        relative_path = regexp_extract("path", ".*/(ingestion_date=[^/]*/.*)", 1)
        files_df = stream_df.select(
            relative_path.alias("file_id"), col("length").alias("size")
        )
        return _with_file_key(files_df.where(_IS_DATA_FILE))

    def empty_files(self) -> DataFrame:
        """List the zero-byte data files across all dates."""
        return self.listing(*self.folders()).where(f"size = 0 AND {_IS_DATA_FILE}")

    def _cut(self, files_df: DataFrame, num_tasks: int) -> DataFrame:
        """Split multi-block files into byte ranges aligned to record boundaries."""
        folder = resolve_task_folder(self.spark, self.root)
        block_size = BLOCK_BYTES
        max_record_size = MOST_RECORD_BYTES

        def scan_block(path: str, start: int) -> dict:
            return summarize_block(folder.read(path, start, start + block_size))

        def build_byte_ranges(file_blocks: pa.Table) -> pa.Table:
            summaries = file_blocks.sort_by("start").to_pylist()
            spans = list(
                pairwise([0, *find_split_offsets(summaries), summaries[0]["size"]])
            )
            read_spans = [
                (start, stop if stop - start <= max_record_size + block_size else start)
                for start, stop in spans
            ]
            file_fields = {
                "file_id": summaries[0]["file_id"],
                "incomplete": read_spans != spans,
            }
            rows = [
                file_fields
                | {
                    "part": part,
                    "is_last": part == len(read_spans) - 1,
                    "start": start,
                    "stop": stop,
                }
                for part, (start, stop) in enumerate(read_spans)
            ]
            return pa.Table.from_pylist(rows, arrow_schema)

        arrow_schema = to_arrow_schema(_BYTE_RANGE_SCHEMA)
        offsets_expr = f"explode(sequence(0L, size - 1, {block_size}L)) AS start"
        blocks_df = files_df.selectExpr("file_id", "size", offsets_expr).repartition(
            num_tasks
        )
        summaries_df = blocks_df.withColumn(
            "summary",
            apply_file_udf(scan_block, _BLOCK_SUMMARY_SCHEMA, "file_id", "start"),
        )
        by_file = summaries_df.select(*blocks_df.columns, "summary.*").groupBy(
            "file_id"
        )
        ranges_df = pin(by_file.applyInArrow(build_byte_ranges, _BYTE_RANGE_SCHEMA))
        if incomplete_row := ranges_df.where("incomplete").first():
            log.warning(
                "Records too long to hold are left out, as in %s",
                incomplete_row["file_id"],
            )
        return ranges_df

    def _manifests(self, files_df: DataFrame) -> DataFrame:
        path = col("file_id")
        is_sidecar = path.endswith(MANIFEST_SUFFIX)
        read_bytes = resolve_task_folder(self.spark, self.root).read
        body = apply_file_udf(read_bytes, BinaryType(), path, lit(0), "size").cast(
            "string"
        )

        def strip_suffix(suffix: str) -> Column:
            return left(path, length(path) - len(suffix))

        referenced_path = concat(
            strip_suffix(FOLDER_MANIFEST), get_json_object(body, "$.raw_filename")
        )
        return (
            files_df.where(is_sidecar | path.endswith(f"/{FOLDER_MANIFEST}"))
            .repartition("file_id")
            .select(
                when(is_sidecar, strip_suffix(MANIFEST_SUFFIX)).otherwise(
                    referenced_path
                ),
                body,
                is_sidecar,
            )
            .toDF("file_id", "body", "is_own")
            .groupBy("file_id")
            .agg(max_by("body", "is_own").alias("body"))
        )

    def _status(self) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.root}/_status")


def with_stored_size_and_checksum(
    files_df: DataFrame, root: str, path_column: str
) -> DataFrame:
    """Like ``with_size_and_checksum``, for files under ``root`` listed by path and ``size``."""
    checksum = apply_file_udf(
        resolve_task_folder(files_df.sparkSession, root).sha256, TEXT, path_column
    )
    size_columns = {
        "file_size_bytes": col("size"),
        "file_size_mb": bytes_to_mib("size"),
    }
    return files_df.repartition(_estimate_workload(files_df)[0]).withColumns(
        size_columns | {"file_sha256": checksum}
    )


def _estimate_workload(files_df: DataFrame) -> tuple[int, int]:
    """Return the number of read tasks to use and the size of the largest file."""
    total_cost, max_file_size = files_df.agg(
        total(col("size") + FILE_OPEN_COST_BYTES), F.max("size")
    ).first()
    parallelism = min(
        files_df.sparkSession.sparkContext.defaultParallelism,
        total_cost // LEAST_TASK_BYTES,
    )
    return (
        max(1, parallelism, math.ceil(total_cost / BYTES_PER_TASK)),
        max_file_size or 0,
    )


def _with_file_key(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        "file_id",
        _url_decode(regexp_extract("file_id", "=([^/]*)/", 1)).alias("ingestion_date"),
        _url_decode(substring_index("file_id", "/", -1)).alias("raw_filename"),
        *files_df.drop("file_id").columns,
    )


def build_raw_path(
    date: ColumnLike, filename: ColumnLike, subfolder: Column | None = None
) -> Column:
    """Build a file's path relative to the raw zone root.

    Filenames are untrusted, so anything that could allow path traversal, hide the file from Spark
    or make it look like a manifest is percent-encoded. Letters, digits, spaces, dots, dashes and
    underscores are otherwise preserved.
    """
    filename = _escaped(filename)
    for pattern, replacement in [
        (r"\A\.", "%2E"),
        (r"\A_", "%5F"),
        (r"\.(?=json\z|_COPYING_)", "%2E"),
    ]:
        filename = regexp_replace(filename, pattern, replacement)
    partition_dir = concat(
        lit("ingestion_date="), replace(_escaped(date), lit(" "), lit("%20"))
    )
    return concat_ws(
        "/", partition_dir, lit(None) if subfolder is None else subfolder, filename
    )


def _escaped(text: ColumnLike) -> Column:
    return replace(translate(url_encode(text), "+", " "), lit("*"), lit("%2A"))


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
