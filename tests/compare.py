"""Compare query results against reference SQL run in DuckDB on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.catalog import load_equivalent_sql
from tallyhouse.schema import CONTEXT_TABLE_SCHEMAS
from tallyhouse.sources.lake import Archive

# Queries that output a wall-clock timestamp, file size or free text, mapped to the column to
# exclude and the reference SQL for the remaining columns.
PARTIAL_SQL_REFERENCES = {
    "raw_to_bronze": ("_load_datetime_utc", "bronze_without_load_time"),
    "csv_to_monthly": ("load_date", "monthly_without_load_time"),
    "quality_suite": ("message", "latest_checks"),
    "quality_report": ("generated_at_utc", "report_summaries_without_time"),
    "silver_to_vault": ("size_mb", "vault_inventory_without_sizes"),
    "table_inventory": ("size_mb", "archive_table_rows"),
    "stamp_lineage": ("_load_datetime_utc", "lineage_of_loadable_files"),
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in (*Archive.TABLES, *CONTEXT_TABLE_SCHEMAS):
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the reference SQL.

    Row order is ignored, and floating-point values are compared within a tolerance.
    """
    excluded_column, sql_name = PARTIAL_SQL_REFERENCES.get(
        query_name, (None, query_name)
    )
    actual = result_df.toArrow()
    actual = actual.drop_columns([excluded_column] if excluded_column else [])
    expected = run_sql(load_equivalent_sql(sql_name), data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in actual.column_names:
        actual_values, expected_values = actual[column], expected[column]
        if column in float_columns:
            assert actual_values.is_null().equals(expected_values.is_null()), column
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=column
            )
        elif not actual_values.equals(expected_values):
            first_mismatch = next(
                i
                for i, pair in enumerate(zip(actual_values, expected_values))
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(first_mismatch, 1).to_pylist()
                == expected.slice(first_mismatch, 1).to_pylist()
            )
