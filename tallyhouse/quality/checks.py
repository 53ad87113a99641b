"""Data quality checks. Each declares its required statistics and a SQL pass condition over them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from tallyhouse.functions.columns import quoted, text_literal
from tallyhouse.operators.reshape import missing_columns
from tallyhouse.quality import figures as fig
from tallyhouse.quality.figures import Statistic, measure
from tallyhouse.schema import (
    FIRST_YEAR,
    INT,
    LONG,
    SILVER_SCHEMA,
    TEXT,
    Expectations,
    make_schema,
)

PASS = "PASS"
FAIL = "FAIL"

CHECK_RESULTS_SCHEMA = make_schema(
    position=INT,
    check_name=TEXT,
    status=TEXT,
    severity=TEXT,
    observed=LONG,
    message=TEXT,
    metrics=TEXT,
)

# SQL predicates that identify invalid silver rows.
ROW_VIOLATION_CONDITIONS = {
    "null_rows": " OR ".join(f"{column} IS NULL" for column in SILVER_SCHEMA.names),
    "negative_rows": "cantidad < 0",
    "invalid_month_rows": "mes NOT BETWEEN 1 AND 12",
    "early_year_rows": f"anio < {FIRST_YEAR}",
}


@dataclass(frozen=True)
class Check:
    """A check whose ``observed``, ``metrics`` and ``passes`` are SQL over named statistics.

    If ``passes`` is omitted, the check passes when the observed value is 0.
    """

    name: str
    expectation: str
    figures: Sequence[Statistic]
    observed: str
    metrics: Mapping[str, str]
    passes: str | None = None
    severity: str = "HIGH"


def status(passed: Column) -> Column:
    """Map a boolean column to ``PASS`` or ``FAIL``. Null maps to ``FAIL``."""
    return when(passed, PASS).otherwise(FAIL)


def get_required_stats(checks: Sequence[Check]) -> list[Statistic]:
    return [stat for check in checks for stat in check.figures]


def run_checks(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    stats_df: DataFrame | None = None,
) -> DataFrame:
    """Run the checks and return one row per check, with its metrics as a JSON string.

    ``tables`` must contain ``TABLE_UNDER_TEST`` and, for reconciliation checks, ``bronze`` and
    ``quarantine``. The tables are not scanned if precomputed statistics are passed as ``stats_df``.
    A check that references a missing column fails without stopping the others.
    """
    if stats_df is None:
        stats_df = measure(tables, get_required_stats(checks))
    results_sql = ", ".join(
        _result_struct_sql(i, check, tables) for i, check in enumerate(checks, start=1)
    )
    return stats_df.selectExpr(f"inline(array({results_sql}))")


def _result_struct_sql(
    position: int, check: Check, tables: Mapping[str, DataFrame]
) -> str:
    observed = f"bigint({check.observed})"
    is_measurable = all(stat.is_measurable(tables) for stat in check.figures)
    pass_condition = (check.passes or f"{observed} = 0") if is_measurable else "false"
    message_prefix = text_literal(f"Expected {check.expectation}; observed ")
    fields = (
        position,
        text_literal(check.name),
        f"IF({pass_condition}, '{PASS}', '{FAIL}')",
        text_literal(check.severity),
        observed,
        f"concat({message_prefix}, coalesce(string({observed}), 'nothing'), '.')",
        f"to_json(named_struct({_key_value_sql(check.metrics)}), map('ignoreNullFields', 'false'))",
    )
    return (
        f"named_struct({_key_value_sql(dict(zip(CHECK_RESULTS_SCHEMA.names, fields)))})"
    )


def _key_value_sql(values: Mapping[str, object]) -> str:
    return ", ".join(f"{text_literal(name)}, {value}" for name, value in values.items())


def _string_array_sql(values: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(text_literal, values))}) AS ARRAY<STRING>)"


def _stats_to_metrics(*stats: Statistic) -> dict[str, str]:
    return {stat.name: stat.name for stat in stats}


def null_count_map_sql(columns: Sequence[str]) -> str:
    """Build the SQL for a metric that maps each column name to its null count."""
    return f"map({_key_value_sql({column: quoted(fig.nulls(column).name) for column in columns})})"


def not_empty() -> Check:
    row_count = fig.Aggregate("row_count", sql="count(*)")
    return Check(
        "not_empty",
        "some rows",
        [row_count],
        row_count.name,
        {"rows": row_count.name},
        "row_count > 0",
    )


def required_columns(df: DataFrame, required: Sequence[str]) -> Check:
    """Check that the required columns exist. Types are ignored and extra columns are allowed."""
    missing = missing_columns(df, required)
    return Check(
        "required_columns",
        "no missing columns",
        figures=[],
        observed=str(len(missing)),
        metrics={
            "missing_columns": _string_array_sql(missing),
            "required_columns": _string_array_sql(required),
            "column_count": str(len(df.columns)),
        },
    )


def no_nulls(columns: Sequence[str]) -> Check:
    null_counts = [fig.nulls(column) for column in columns]
    return Check(
        "no_nulls_required_columns",
        "no null values",
        null_counts,
        observed=" + ".join(quoted(count.name) for count in null_counts),
        metrics={
            "columns_with_nulls": f"map_filter({null_count_map_sql(columns)}, (name, n) -> n > 0)",
            "checked_columns": _string_array_sql(columns),
        },
    )


def non_negative(column: str) -> Check:
    """Check that no value is negative. Nulls are handled by ``no_nulls``."""
    negative_count = fig.count_where(f"negative_{column}", column, "< 0")
    count_sql = quoted(negative_count.name)
    expectation = f"no rows with a negative {column}"
    return Check(
        f"non_negative_{column}",
        expectation,
        [negative_count],
        count_sql,
        {"negative_rows": count_sql},
    )


def month_range(column: str = "mes") -> Check:
    """Check that every month is between 1 and 12. Nulls are handled by ``no_nulls``."""
    invalid_count = fig.count_where(f"invalid_{column}", column, "NOT BETWEEN 1 AND 12")
    stats = [invalid_count, fig.column_min(column), fig.greatest(column)]
    invalid_rows, min_month, max_month = (quoted(stat.name) for stat in stats)
    metrics = {
        "invalid_rows": invalid_rows,
        "min_month": min_month,
        "max_month": max_month,
    }
    return Check(
        "month_range",
        "no rows with a month outside 1..12",
        stats,
        invalid_rows,
        metrics,
    )


def year_range(first_year: int, column: str = "anio") -> Check:
    """Check that no year is earlier than ``first_year``. Fails if there are no non-null years."""
    stats = [fig.column_min(column), fig.greatest(column)]
    min_year, max_year = (quoted(stat.name) for stat in stats)
    return Check(
        "year_range",
        f"a first year of {first_year} or later",
        stats,
        observed=min_year,
        metrics={"min_year": min_year, "max_year": max_year},
        passes=f"{min_year} >= {first_year:d}",
    )


def unique_grain(grain: Sequence[str]) -> Check:
    """Check that the ``grain`` columns form a unique key. Comparison is null-safe and case-sensitive."""
    duplicate_count = fig.DuplicateKeyCount("duplicate_combinations", tuple(grain))
    metrics = {
        "grain_columns": _string_array_sql(grain),
        **_stats_to_metrics(duplicate_count),
    }
    return Check(
        "unique_grain",
        "no repeated combinations",
        [duplicate_count],
        duplicate_count.name,
        metrics,
    )


def catalog_cardinality(expected: Expectations) -> Check:
    """Check that the release has the state and municipality counts expected for national coverage."""
    return Check(
        "catalog_cardinality",
        f"{expected.states} states with at least {expected.min_municipalities} municipalities",
        fig.CATALOG_CARDINALITIES,
        observed="entities",
        metrics=_stats_to_metrics(*fig.CATALOG_CARDINALITIES),
        passes=f"entities = {expected.states} AND municipalities >= {expected.min_municipalities}",
        severity="MEDIUM",
    )


def row_reconciliation() -> Check:
    """Check that silver and quarantine together contain twelve rows per bronze row."""
    return Check(
        "row_count_reconciliation",
        "no rows beyond or short of bronze's month cells",
        [fig.SILVER_ROWS, fig.BRONZE_ROWS, fig.QUARANTINED_ROWS],
        observed=f"silver_rows - ({fig.EXPECTED_SILVER_ROWS})",
        metrics={
            **_stats_to_metrics(fig.BRONZE_ROWS, fig.QUARANTINED_ROWS),
            "expected_silver_rows": fig.EXPECTED_SILVER_ROWS,
            "actual_silver_rows": "silver_rows",
        },
    )


def total_reconciliation() -> Check:
    """Check that the silver and quarantine totals sum to the bronze total. Quarantined quantities
    are negative or null, so the silver total alone can exceed the bronze total."""
    stats = [
        fig.BRONZE_TOTAL,
        fig.QUARANTINED_TOTAL,
        fig.SILVER_TOTAL,
        fig.NEGATIVE_CELLS,
    ]
    return Check(
        "total_quantity_consistency",
        "no difference from bronze's total",
        stats,
        observed=fig.TOTAL_DIFFERENCE,
        metrics={
            **_stats_to_metrics(*stats),
            "bronze_total_expected": fig.EXPECTED_SILVER_TOTAL,
            "difference": fig.TOTAL_DIFFERENCE,
        },
    )
