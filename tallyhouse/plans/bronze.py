"""Load raw files into bronze: parse the source's wide rows leniently and add lineage columns."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.functions.numbers import try_parse_long
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.inspection import analyze_header_layouts
from tallyhouse.schema import (
    BRONZE_SCHEMA,
    EXTRA_VALUES_SCHEMA,
    LONG,
    TEXT,
    WIDE_SCHEMA,
    make_schema,
)
from tallyhouse.session import run_in_parallel, resolve_utc_time
from tallyhouse.sources.delimited import parse_numbered_records, records
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.manifests import parse_manifests
from tallyhouse.sources.raw import FILE_KEY
from tallyhouse.sources.scratch import pin
from tallyhouse.sources.snapshots import SnapshotFolder, write_atomically

log = logging.getLogger(__name__)

LOADED = "loaded"
BAD_HEADER = "bad_header"
BAD_MANIFEST = "bad_manifest"
BAD_RECORD = "bad_record"

REJECTED_FILES_SCHEMA = make_schema(
    ingestion_date=TEXT, raw_filename=TEXT, status=TEXT, reason=TEXT
)

_NUMERIC_COLUMNS = [field.name for field in WIDE_SCHEMA if field.dataType == LONG]
_STRING_COLUMNS = [field.name for field in WIDE_SCHEMA if field.dataType == TEXT]


def validate_headers(chunks: DataFrame) -> DataFrame:
    """Check that each file has every wide column exactly once. Extra columns are allowed.

    Returns each file's ``status``, rejection ``reason``, wide column indices (``places``) and
    extra columns (``added``). Files with an oversized record are also rejected.
    """

    def column_indices(names: list[str]) -> Column:
        return transform(
            lit(names), lambda n: array_position("names", n).cast("int") - 1
        )

    def format_error(verb: str, names: Column) -> Column:
        return when(size(names) > 0, concat(lit(f"{verb} "), array_join(names, ", ")))

    reason = concat_ws(
        "; ",
        format_error("lacks", col("missing")),
        format_error("repeats", array_intersect("clashing", lit(WIDE_SCHEMA.names))),
    )
    indices = struct(
        column_indices(_NUMERIC_COLUMNS).alias("numbers"),
        column_indices(_STRING_COLUMNS).alias("texts"),
    )
    columns_sql = """transform(names, (name, at) ->
        named_struct('position', at + 1, 'header', header[at], 'column_name', name))"""
    extra_columns = F.filter(
        expr(columns_sql), lambda column: ~column["column_name"].isin(WIDE_SCHEMA.names)
    )
    is_truncated = col("incomplete")
    result_columns = {
        "status": when(is_truncated, BAD_RECORD)
        .when(reason == "", LOADED)
        .otherwise(BAD_HEADER),
        "reason": when(is_truncated, "a record is too long to hold").otherwise(reason),
        "places": indices,
        "added": extra_columns,
    }
    return (
        analyze_header_layouts(chunks)
        .withColumns(result_columns)
        .select(*FILE_KEY, *result_columns)
    )


def validate_files(chunks: DataFrame, manifests: DataFrame) -> DataFrame:
    """Validate each file's header and manifest lineage fields. Manifest errors take precedence."""
    manifest = col("manifest")
    manifest_error = (
        when(col("declared").isNull(), "no manifest")
        .when(manifest["ingestion_date"].isNull(), "manifest is unreadable or undated")
        .when(
            manifest["ingestion_date"] != col("ingestion_date"),
            "manifest is of another date",
        )
        .when(manifest["record_source"].isNull(), "manifest lacks record_source")
        .when(manifest["file_sha256"].isNull(), "manifest lacks file_sha256")
    )
    manifest_bodies = manifests.select("file_id", "body", lit(True).alias("declared"))
    return parse_manifests(
        validate_headers(chunks).join(manifest_bodies, "file_id", "left")
    ).select(
        *FILE_KEY,
        when(manifest_error.isNotNull(), BAD_MANIFEST)
        .otherwise(col("status"))
        .alias("status"),
        coalesce(manifest_error, "reason").alias("reason"),
        "places",
        "added",
        "manifest.record_source",
        "manifest.file_sha256",
    )


def parse_wide_rows(
    chunks: DataFrame, validations: DataFrame, num_tasks: int = 0
) -> DataFrame:
    """Parse the records of valid files into the 21 wide columns, plus their file's metadata.

    Empty fields, missing fields and unparseable numbers become null. No records are dropped.
    """
    valid_files = validations.filter(col("status") == LOADED).drop(
        "status", "reason", "added"
    )
    valid_chunks = lookup_join(
        chunks.select("file_id", "part", "text"), valid_files, ["file_id"]
    )
    rows = records(valid_chunks, num_tasks).filter("NOT is_header")
    return _with_wide_columns(rows, *valid_files.drop("places").columns)


def extract_extra_values(
    chunks: DataFrame, validations: DataFrame, clock: datetime
) -> DataFrame:
    """Return one row per record and extra column (not in the wide schema) of each valid file."""
    files_with_extras = validations.filter(
        (col("status") == LOADED) & (size("added") > 0)
    )
    # The semi join is applied before the text is read, so other files are never opened.
    text_chunks = chunks.select("file_id", "part", "is_last", "text")
    text_chunks = lookup_join(
        text_chunks, files_with_extras.select("file_id"), ["file_id"], "semi"
    )
    rows = lookup_join(
        parse_numbered_records(text_chunks).filter("NOT is_header"),
        files_with_extras,
        ["file_id"],
    )
    wide_df = _with_wide_columns(
        rows, *files_with_extras.columns, "record_no", "fields"
    )
    exploded_df = stamp_lineage(wide_df, clock).selectExpr("*", "inline(added)")
    raw_value = expr("nullif(get(fields, position - 1), '')")
    return exploded_df.withColumn("value", raw_value).select(*EXTRA_VALUES_SCHEMA.names)


def _with_wide_columns(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    # Parsing all numbers in one loop keeps the generated code small enough for the JIT compiler.
    numbers = transform(
        "places.numbers", lambda index: try_parse_long(get("fields", index))
    )
    return df.withColumn("numbers", numbers).selectExpr(
        *passthrough_columns,
        *(f"numbers[{i}] AS {name}" for i, name in enumerate(_NUMERIC_COLUMNS)),
        *(
            f"nullif(get(fields, places.texts[{i}]), '') {name}"
            for i, name in enumerate(_STRING_COLUMNS)
        ),
    )


def stamp_lineage(df: DataFrame, clock: datetime) -> DataFrame:
    """Add the five lineage columns. The checksum is copied from the manifest without verification."""
    source_file = concat(
        lit("ingestion_date="), "ingestion_date", lit("/"), "raw_filename"
    )
    return df.withColumns(
        {
            "_record_source": col("record_source"),
            "_load_datetime_utc": lit(resolve_utc_time(clock).isoformat()),
            "_source_file": source_file,
            "_source_file_sha256": col("file_sha256"),
            "_ingestion_date": col("ingestion_date"),
        }
    )


def get_rejected_files_layer(lake: Lake, job_name: str) -> SnapshotFolder:
    """Return the layer that stores a job's rejected raw files and rejection reasons by date."""
    return lake.layer(f"reports/{job_name}_rejected_files", REJECTED_FILES_SCHEMA)


def report_rejections(
    validations: DataFrame, report_layer: SnapshotFolder, date: str
) -> None:
    """Write a report of rejected files and their reasons, and log a warning if there are any."""
    rejected_files = validations.filter(col("status") != LOADED).select(
        *REJECTED_FILES_SCHEMA.names
    )
    example_expr = F.min(format_string("%s (%s)", "raw_filename", "reason"))
    count, example = (
        report_layer.write(date, rejected_files).agg(F.count("*"), example_expr).first()
    )
    if count:
        message = "%d raw files of %s were left out, such as %s; see %s"
        log.warning(message, count, date, example, report_layer.path(date))


def load_bronze(
    lake: Lake, date: str | None = None, clock: datetime | None = None
) -> DataFrame:
    """Load a raw release (the latest by default) into bronze and return the stored snapshot.

    Values of extra source columns are published to ``lake.extras`` together with the snapshot.
    """
    release, clock = lake.raw.release(date), resolve_utc_time(clock)
    validations = pin(validate_files(release.passages, release.manifests))
    wide_df, extras_df, _ = run_in_parallel(
        lake.spark,
        [
            lambda: parse_wide_rows(release.passages, validations),
            lambda: extract_extra_values(release.passages, validations, clock),
            lambda: report_rejections(
                validations, get_rejected_files_layer(lake, "bronze"), release.date
            ),
        ],
    )
    bronze_df = stamp_lineage(wide_df, clock).select(*BRONZE_SCHEMA.names)
    return write_atomically(
        {lake.bronze: bronze_df, lake.extras: extras_df}, release.date
    )[0]
