"""Schema inference for CSV files of unknown layout, based on all values in each column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.numbers import try_parse_long
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.delimited import parse_headers, parse_numbered_records, records

# Ordered from narrowest to widest. A column gets the widest type any of its values requires.
INFERRED_TYPES = ("BIGINT", "DOUBLE", "STRING")
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def infer_column_types(chunks: DataFrame) -> DataFrame:
    """Return the 1-based ``position``, raw ``header`` and ``inferred_type`` of each file's columns.

    Empty fields are ignored, and a column with only empty fields defaults to ``STRING``.
    """
    field = col("field")
    type_rank = when(try_parse_long(field).isNotNull(), 0).when(
        field.rlike(DECIMAL_PATTERN), 1
    )
    widest_types = (
        records(chunks)
        .filter("NOT is_header")
        .select("file_id", posexplode("fields").alias("place", "field"))
        .filter(field != "")
        .groupBy("file_id", "place")
        .agg(F.max(type_rank.otherwise(2)).alias("needs"))
    )
    headers = parse_headers(chunks).select(
        "file_id", posexplode("header").alias("place", "header")
    )
    return headers.join(widest_types, ["file_id", "place"], "left").select(
        "file_id",
        (col("place") + 1).alias("position"),
        "header",
        coalesce(get(lit(list(INFERRED_TYPES)), "needs"), lit("STRING")).alias(
            "inferred_type"
        ),
    )


def parse_typed_values(chunks: DataFrame) -> DataFrame:
    """Return one row per file, record and column, with the value in its ``<type>_value`` column.

    Empty and missing fields become null, and fields beyond the last header column are dropped.
    """
    column_metadata = collect_list(struct("position", "header", "inferred_type")).alias(
        "columns"
    )
    file_schemas = infer_column_types(chunks).groupBy("file_id").agg(column_metadata)
    rows = lookup_join(
        parse_numbered_records(chunks).filter("NOT is_header"),
        file_schemas,
        ["file_id"],
    )
    cells = rows.selectExpr("file_id", "record_no", "fields", "inline(columns)")
    raw_value = expr("nullif(get(fields, position - 1), '')")

    def cast_if_inferred(type_name: str) -> Column:
        return when(col("inferred_type") == type_name, raw_value.try_cast(type_name))

    value_columns = {
        f"{name.lower()}_value": cast_if_inferred(name) for name in INFERRED_TYPES
    }
    return cells.withColumns(value_columns).drop("fields")


def preview_columns(chunks: DataFrame, num_records: int = 5) -> DataFrame:
    """Return ``infer_column_types`` output plus each column's raw ``first_values`` in file order."""
    first_records = parse_numbered_records(chunks).filter(
        col("record_no").between(1, num_records)
    )
    sorted_records = sort_array(collect_list(struct("record_no", "fields")))["fields"]
    samples = first_records.groupBy("file_id").agg(sorted_records.alias("records"))
    values_sql = "transform(records, fields -> nullif(get(fields, position - 1), ''))"
    columns_df = infer_column_types(chunks).join(samples, "file_id", "left")
    preview_df = columns_df.withColumn(
        "first_values", expr(f"coalesce({values_sql}, array())")
    )
    return preview_df.drop("records")
