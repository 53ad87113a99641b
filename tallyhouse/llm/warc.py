"""Read and write sharded WARC archives of web pages.

Output is byte-for-byte deterministic regardless of input partitioning, so retried and speculative
tasks are idempotent. Each file appears under its final name only once fully written. The archive
is committed by its manifest, which lists every file and is written last.
"""

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    greatest,
    lit,
    lpad,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import SLICE_BYTES, slice_by_text_size
from tallyhouse.llm.warc_records import (
    Page,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running import with_running_totals
from tallyhouse.session import resolve_utc_time
from tallyhouse.sources.files import resolve_task_folder
from tallyhouse.sources.lake import UNDATED
from tallyhouse.sources.scratch import stored
from tallyhouse.sources.snapshots import VersionedFolders, new_version
from tallyhouse.sources.task_files import TaskFolder

MANIFEST_SCHEMA = "file string, shard int, records long, bytes long, sha256 string"
RECORD_FIELDS = {
    "page_id": ("long", pa.int64()),
    "payload_bytes": ("long", pa.int64()),
    "payload_digest": ("string", pa.string()),
    "record_type": ("string", pa.string()),
    "refers_to": ("long", pa.int64()),
    "url": ("string", pa.string()),
    "record_id": ("string", pa.string()),
    "file": ("string", pa.string()),
    "payload": ("binary", pa.binary()),
}

# These two limits cap the size of the broadcast shard bounds. Past the cap, shards grow instead.
MAX_SHARDS = 50_000
KEY_URL_CHARS = 128
SAMPLES_PER_SHARD = 64
HEADER_BYTES = 500


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    revisit_bytes: int = 0,
    shard_bytes: int = 64 << 20,
    file_bytes: int = 16 << 20,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row and return the manifest.

    Records are sorted by URL and id into shards of about ``shard_bytes`` of payload. Files roll
    over before exceeding ``file_bytes`` compressed; an oversized record gets its own file. Payloads
    of at least ``revisit_bytes`` are deduplicated: the lowest id gets the ``response`` record and
    the others get ``revisit`` records.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Rows with a
    null id are written without one and are never referenced. Duplicate rows produce duplicate
    records, other columns are ignored, and empty input produces an empty manifest. A committed
    archive is never overwritten; rerun an interrupted write to complete it.
    """
    spark = pages.sparkSession
    manifests = _manifests(spark, folder)
    if manifests.dates():
        raise FileExistsError(f"{folder} already holds an archive.")
    date = f"{resolve_utc_time(captured_at):%Y-%m-%dT%H:%M:%SZ}"
    records = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "make_valid_utf8(url) AS url",
        "coalesce(CAST(html AS BINARY), X'') AS payload",
    ).withColumns({"content": unhex(sha2("payload", 256)), "key": _sort_key()})
    index = stored(records.withColumn("size", octet_length("payload")).drop("payload"))

    bounds = _compute_shard_bounds(index, shard_bytes)
    with_originals = lookup_join(
        records, _find_revisit_originals(index, revisit_bytes), ["content"], "left"
    )
    members = _compress_records(with_originals, bounds, date).repartitionById(
        len(bounds) + 1, "shard"
    )
    target = resolve_task_folder(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_rows(batches, "member"), itemgetter("shard")):
            for entry in _write_shard_files(
                map(itemgetter("member"), rows), target, shard, date, file_bytes
            ):
                yield pa.RecordBatch.from_pylist([entry])

    manifest = members.sortWithinPartitions("shard", "key", "member").mapInArrow(
        write_partition, MANIFEST_SCHEMA
    )
    with new_version([manifests], UNDATED) as (path,):
        manifest.write.json(path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest as ``file, shard, records, bytes, sha256``."""
    manifests = _manifests(spark, folder)
    return spark.read.schema(MANIFEST_SCHEMA).json(
        manifests.complete_paths(manifests.resolve())
    )


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read one row per response or revisit record from the files listed in the manifest.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For revisits,
    ``payload`` is null and ``refers_to`` is the original response's ``page_id``. Digests, file
    sizes and record counts are verified even when ``payloads=False`` omits the payload column.
    """
    source = resolve_task_folder(spark, folder)
    columns = {
        name: types
        for name, types in RECORD_FIELDS.items()
        if payloads or name != "payload"
    }
    schema = pa.schema({name: arrow_type for name, (_, arrow_type) in columns.items()})

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in _rows(batches, "file"):
            for row in _read_verified_pages(source, entry):
                rows.append(row)
                buffered_bytes += HEADER_BYTES + row["payload_bytes"]
                if buffered_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = read_manifest(spark, folder)
    repartitioned = manifest.repartition(min(max(manifest.count(), 1), MAX_SHARDS))
    return repartitioned.mapInArrow(
        read_partition,
        ", ".join(f"{name} {sql_type}" for name, (sql_type, _) in columns.items()),
    )


def _manifests(spark: SparkSession, folder: str) -> VersionedFolders:
    return VersionedFolders(spark, folder, label="manifest")


def _sort_key() -> Column:
    """Build a string sort key from URL and id. Flipping the sign bit sorts negative ids first."""
    sortable_id = lpad(F.hex(col("page_id").bitwiseXOR(lit(-(2**63)))), 16, "0")
    return concat_ws(" ", substring("url", 1, KEY_URL_CHARS), sortable_id)


def _find_revisit_originals(index: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return the ``original`` page for each duplicate payload of at least ``revisit_bytes``."""
    page = when(col("page_id").isNotNull(), struct("page_id", "url"))
    groups = index.filter(col("size") >= revisit_bytes).groupBy("content")
    payload_counts = groups.agg(
        F.min(page).alias("original"), F.count("*").alias("copies")
    )
    return payload_counts.filter("copies > 1").drop("copies")


def _compute_shard_bounds(index: DataFrame, shard_bytes: int) -> list[str]:
    """Compute range partition bounds: the starting key of every shard except the first.

    Spark's range partitioner resamples on every run. To stay deterministic, this samples keys by
    hash, with probability proportional to record size.
    """
    weight = col("size").cast("long") + HEADER_BYTES
    shard_bytes = max(
        shard_bytes, (index.agg(F.sum(weight)).first()[0] or 0) // MAX_SHARDS
    )
    sample_interval = max(1, shard_bytes // SAMPLES_PER_SHARD)
    sample = index.filter(pmod(xxhash64("key"), lit(sample_interval)) < weight)
    key_weights = sample.groupBy("key").agg(
        greatest(F.max(weight), lit(sample_interval)).alias("n")
    )
    cumulative = with_running_totals(key_weights, {"upto": col("n")}, ["key"])
    start_keys = cumulative.groupBy(expr(f"(upto - n) div {shard_bytes}")).agg(
        F.min("key").alias("key")
    )
    return sorted(row.key for row in start_keys.collect())[1:]


def _compress_records(records: DataFrame, bounds: list[str], date: str) -> DataFrame:
    """Serialize and compress each record before the shuffle to reduce shuffle size."""
    bounds_broadcast = records.sparkSession.sparkContext.broadcast(bounds)

    def build_member(row: dict) -> bytes:
        original = row["original"] and Page(**row["original"])
        is_revisit = original and original.page_id != row["page_id"]
        page = Page(row["page_id"], row["url"])
        return build_page_record(
            page, row["payload"], date, original if is_revisit else None
        )

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in slice_by_text_size(batch["payload"])):
                shards = [
                    bisect_right(bounds_broadcast.value, key)
                    for key in chunk["key"].to_pylist()
                ]
                members = pa.array(map(build_member, chunk.to_pylist()), pa.binary())
                columns = [pa.array(shards, pa.int32()), chunk["key"], members]
                yield pa.record_batch(columns, ["shard", "key", "member"])

    return records.drop("content").mapInArrow(
        compress_partition, "shard int, key string, member binary"
    )


def _rows(batches: Iterable[pa.RecordBatch], sizing_column: str) -> Iterator[dict]:
    for batch in batches:
        for rows in slice_by_text_size(batch[sizing_column]):
            yield from batch[rows].to_pylist()


def _write_shard_files(
    members: Iterator[bytes], target: TaskFolder, shard: int, date: str, file_bytes: int
) -> Iterator[dict]:
    """Stream one shard into numbered files and yield a manifest entry for each file."""
    member = next(members, None)
    for file_idx in count():
        if member is None:
            return
        file_name = f"pages-{shard:05d}-{file_idx:05d}.warc.gz"
        warcinfo = build_warcinfo_record(file_name, date)
        size = len(warcinfo)
        num_records = 0
        digest = hashlib.sha256(warcinfo)
        with target.create(file_name) as file:
            file.write(warcinfo)
            while member is not None and (
                not num_records or size + len(member) <= file_bytes
            ):
                file.write(member)
                digest.update(member)
                size, num_records, member = (
                    size + len(member),
                    num_records + 1,
                    next(members, None),
                )
        yield {
            "file": file_name,
            "shard": pa.scalar(shard, pa.int32()),
            "records": num_records,
            "bytes": size,
            "sha256": digest.hexdigest(),
        }


def _read_verified_pages(source: TaskFolder, entry: dict) -> Iterator[dict]:
    num_records = 0
    with source.open(entry["file"]) as file:
        for num_records, row in enumerate(read_pages(file), 1):
            yield row | {"file": entry["file"]}
        if (file.size(), num_records) != (entry["bytes"], entry["records"]):
            raise ValueError(f"{entry['file']} does not match the manifest.")
