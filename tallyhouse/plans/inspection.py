"""Inspect raw files before loading: column profiling, schema drift and manifest audits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    col,
    count,
    count_if,
    every,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import prevent_inlining
from tallyhouse.functions.numbers import try_parse_long
from tallyhouse.functions.text import snake_case
from tallyhouse.operators.reshape import stack
from tallyhouse.schema import WIDE_SCHEMA
from tallyhouse.sources.delimited import parse_headers, records
from tallyhouse.sources.manifests import parse_manifests


def profile_columns(chunks: DataFrame) -> DataFrame:
    """Profile columns across all files, returning one row per distinct raw header name.

    Reports the minimum ``position``, file and record counts, the counts of null (empty or missing)
    and non-integer values, and the inferred type. If a file has a duplicate header name, only the
    first occurrence is used.
    """
    field = col("field")
    is_data = ~col("is_header")
    fields = records(chunks).select(
        "file_id", "is_header", posexplode("fields").alias("place", "field")
    )
    counts = fields.groupBy(
        "file_id", "place", when(~is_data, field).alias("header")
    ).agg(
        count_if(is_data).alias("fields"),
        count_if(is_data & (field != "")).alias("filled"),
        count(when(is_data, try_parse_long(field))).alias("integers"),
    )
    # Every record has a first field, so the maximum count over positions is the file's record count.
    position_stats = (
        counts.withColumn(
            "records", F.max("fields").over(Window.partitionBy("file_id"))
        )
        .groupBy("file_id", "place")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("header", "records", "filled", "integers")
            )
        )
    )
    first_occurrences = (
        position_stats.filter("header != ''")
        .groupBy("file_id", "header")
        .agg(F.min(struct("place", "records", "filled", "integers")).alias("first"))
    )
    row_count, non_null_count, integer_count = (
        F.sum(f"first.{name}") for name in ("records", "filled", "integers")
    )
    inferred_type = when(
        (non_null_count > 0) & (non_null_count == integer_count), "BIGINT"
    ).otherwise("STRING")
    return first_occurrences.groupBy(col("header").alias("column_name")).agg(
        (F.min("first.place") + 1).alias("position"),
        count("*").alias("file_count"),
        row_count.alias("record_count"),
        (row_count - non_null_count).alias("null_count"),
        (non_null_count - integer_count).alias("non_integer_count"),
        inferred_type.alias("inferred_type"),
    )


def analyze_header_layouts(chunks: DataFrame) -> DataFrame:
    """Return each file's ``header``, normalized ``names`` and differences from the wide schema.

    ``missing``, ``clashing`` (duplicates) and ``extra`` are sorted arrays of column names.
    """
    headers = parse_headers(chunks).withColumn(
        "names", prevent_inlining(transform("header", snake_case))
    )
    expected = lit(WIDE_SCHEMA.names)
    actual = array_remove("names", "")

    def is_duplicate(name: Column, index: Column) -> Column:
        return (name != "") & (array_position("names", name) <= index)

    return headers.withColumns(
        {
            "missing": sort_array(array_except(expected, actual)),
            "clashing": sort_array(array_distinct(F.filter("names", is_duplicate))),
            "extra": sort_array(array_except(actual, expected)),
        }
    )


def audit_headers(chunks: DataFrame) -> DataFrame:
    """Report schema drift per file, with the ``analyze_header_layouts`` arrays joined as strings."""
    return analyze_header_layouts(chunks).select(
        "file_id",
        size("names").alias("column_count"),
        array_join("names", ",").alias("normalized"),
        *(
            array_join(name, ",").alias(name)
            for name in ("missing", "clashing", "extra")
        ),
        (size("names") - size(array_remove("names", ""))).alias("unnamed"),
    )


def audit_manifests(file_stats: DataFrame, manifests: DataFrame) -> DataFrame:
    """Validate files against their manifests. ``status`` is the first error found, or ``ok``."""
    parsed_manifests = parse_manifests(manifests).withColumn("declared", lit(True))
    manifest = col("manifest")
    required_fields = (
        "file_size_bytes",
        "ingestion_date",
        "file_sha256",
        "record_source",
    )
    status = (
        when(col("file_sha256").isNull(), "no_file")
        .when(col("declared").isNull(), "no_manifest")
        .when(
            greatest(*(manifest[name].isNull() for name in required_fields)),
            "unreadable",
        )
        .when(manifest["ingestion_date"] != col("ingestion_date"), "wrong_date")
        .when(manifest["file_size_bytes"] != col("file_size_bytes"), "wrong_size")
        .when(manifest["file_sha256"] != col("file_sha256"), "wrong_digest")
        .otherwise("ok")
    )
    return file_stats.join(parsed_manifests, "file_id", "full").select(
        "file_id", "ingestion_date", "raw_filename", status.alias("status")
    )


def diff_files(old_files: DataFrame, new_files: DataFrame) -> DataFrame:
    """Classify each filename by checksum and size as ``added``, ``removed``, ``changed`` or ``kept``."""
    dfs_by_size_column = {"old_bytes": old_files, "new_bytes": new_files}
    files = stack(
        df.selectExpr("raw_filename", "file_sha256", f"file_size_bytes AS {name}")
        for name, df in dfs_by_size_column.items()
    )
    size_sums = [F.sum(name).alias(name) for name in dfs_by_size_column]
    old_bytes, new_bytes = map(col, dfs_by_size_column)
    change_type = (
        when(count(old_bytes) == 0, "added")
        .when(count(new_bytes) == 0, "removed")
        .when(every(old_bytes.eqNullSafe(new_bytes)), "kept")
        .otherwise("changed")
    )
    versions = files.groupBy("raw_filename", "file_sha256").agg(*size_sums)
    return versions.groupBy("raw_filename").agg(change_type.alias("change"), *size_sums)
