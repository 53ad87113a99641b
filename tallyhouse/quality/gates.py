"""Data quality gates between layers.

A gate reads one snapshot from ``layers``, writes its results to ``lake``, logs them and returns
the stored results. If ``strict``, it raises ``QualityGateFailed`` naming the first failed check,
after the results have been written and logged.
"""

import logging
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, when

from tallyhouse.errors import QualityGateFailed
from tallyhouse.operators.reshape import missing_columns
from tallyhouse.quality import checks, figures
from tallyhouse.quality.checks import (
    PASS,
    CHECK_RESULTS_SCHEMA,
    Check,
    get_required_stats,
    run_checks,
    status,
)
from tallyhouse.quality.report import QualityReportStore
from tallyhouse.schema import (
    GRAIN,
    LINEAGE_COLUMNS,
    SILVER_SCHEMA,
    SNAPSHOT_DATE,
    Expectations,
)
from tallyhouse.session import run_in_parallel, resolve_utc_time
from tallyhouse.sources.lake import Lake, Layers
from tallyhouse.sources.scratch import pin
from tallyhouse.sources.snapshots import SnapshotFolder

log = logging.getLogger(__name__)


def read_release_tables(layers: Layers, *dates: str) -> dict[str, DataFrame]:
    """Read silver as the table under test, with matching bronze and quarantine (empty if absent)."""
    return {
        figures.TABLE_UNDER_TEST: layers.silver.read(*dates),
        "bronze": layers.bronze.read(*dates),
        "quarantine": layers.quarantine.read(*dates),
    }


def build_bronze_checks(bronze_df: DataFrame) -> list[Check]:
    """Build the checks that bronze has its lineage columns and is not empty."""
    return [checks.required_columns(bronze_df, LINEAGE_COLUMNS), checks.not_empty()]


def build_silver_checks(silver_df: DataFrame) -> list[Check]:
    """Build the five silver gate checks. Null counts are reported but do not fail the gate."""
    schema_check = checks.required_columns(silver_df, SILVER_SCHEMA.names)
    present_columns = [
        column for column in SILVER_SCHEMA.names if column in silver_df.columns
    ]
    return [
        checks.row_reconciliation(),
        replace(
            schema_check,
            figures=[figures.nulls(column) for column in present_columns],
            metrics={
                **schema_check.metrics,
                "null_counts": checks.null_count_map_sql(present_columns),
            },
        ),
        checks.non_negative("cantidad"),
        checks.month_range(),
        checks.unique_grain(GRAIN),
    ]


def build_suite_checks(
    silver_df: DataFrame, expected: Expectations = Expectations()
) -> list[Check]:
    """Build the ten checks in the quality report."""
    return [
        checks.not_empty(),
        checks.required_columns(silver_df, SILVER_SCHEMA.names),
        checks.no_nulls(SILVER_SCHEMA.names),
        checks.non_negative("cantidad"),
        checks.month_range(),
        checks.year_range(expected.first_year),
        checks.unique_grain(GRAIN),
        checks.catalog_cardinality(expected),
        checks.row_reconciliation(),
        checks.total_reconciliation(),
    ]


def enforce_gate(
    results_df: DataFrame, gate_label: str, strict: bool = True
) -> DataFrame:
    """Log every check result, then raise for the first failure if ``strict``."""
    failures = []
    for result in sorted(results_df.collect(), key=lambda row: row["position"]):
        log.info("%s: %s", gate_label, result.asDict())
        if result["status"] != PASS:
            failures.append(result)
    if strict and failures:
        first_failure = failures[0].asDict()
        check_label = (
            f"{first_failure.pop('position')}, {first_failure.pop('check_name')}"
        )
        raise QualityGateFailed(
            f"{gate_label} failed at check {check_label}: {first_failure}"
        )
    return results_df


def get_gate_results_layer(lake: Lake, layer: str) -> SnapshotFolder:
    """Return the layer that stores the results of the ``bronze`` or ``silver`` gate."""
    return lake.layer(f"reports/{layer}_validation", CHECK_RESULTS_SCHEMA)


def gate_bronze(
    layers: Layers, lake: Lake, date: str | None = None, strict: bool = True
) -> DataFrame:
    """Validate a bronze snapshot, the latest by default."""
    date = layers.bronze.resolve(date)
    results_df = get_gate_results_layer(lake, "bronze").write(
        date, _check_bronze(layers.bronze.read(date))
    )
    return enforce_gate(results_df, f"The bronze gate of {date}", strict)


def summarize_bronze_gate(bronze_df: DataFrame, date: str | None) -> DataFrame:
    """Run the bronze checks and summarize the results in a single row."""
    return _check_bronze(bronze_df).agg(
        lit(date).cast("string").alias("ingestion_date"),
        F.max(when(col("check_name") == "not_empty", col("observed"))).alias(
            "row_count"
        ),
        lit(len(bronze_df.columns)).alias("column_count"),
        lit(",".join(missing_columns(bronze_df, LINEAGE_COLUMNS))).alias(
            "missing_columns"
        ),
        status(every(col("status") == PASS)).alias("status"),
    )


def _check_bronze(bronze_df: DataFrame) -> DataFrame:
    return run_checks(
        {figures.TABLE_UNDER_TEST: bronze_df}, build_bronze_checks(bronze_df)
    )


def measure_release(layers: Layers, date: str) -> DataFrame:
    """Compute a release's ``stats_df`` once, for reuse by ``gate_silver`` and ``gate_quality``."""
    tables = read_release_tables(layers, date)
    return pin(
        figures.measure(
            tables,
            get_required_stats(build_suite_checks(tables[figures.TABLE_UNDER_TEST])),
        )
    )


def gate_silver(
    layers: Layers,
    lake: Lake,
    date: str | None = None,
    strict: bool = True,
    stats_df: DataFrame | None = None,
) -> DataFrame:
    """Validate a silver snapshot, the latest by default, against its source bronze snapshot."""
    date = layers.silver.resolve(date)
    tables = read_release_tables(layers, date)
    results_df = run_checks(
        tables, build_silver_checks(tables[figures.TABLE_UNDER_TEST]), stats_df
    )
    stored_df = get_gate_results_layer(lake, "silver").write(date, results_df)
    return enforce_gate(stored_df, f"The silver gate of {date}", strict)


def gate_quality(
    layers: Layers,
    lake: Lake,
    date: str | None = None,
    strict: bool = True,
    expected: Expectations = Expectations(),
    clock: datetime | None = None,
    stats_df: DataFrame | None = None,
) -> DataFrame:
    """Write the quality report for a silver snapshot. A failure of any severity fails the gate."""
    date = layers.silver.resolve(date)
    tables = read_release_tables(layers, date)
    results_df = run_checks(
        tables, build_suite_checks(tables[figures.TABLE_UNDER_TEST], expected), stats_df
    )
    report_store = QualityReportStore(lake)
    report_store.write(date, results_df, clock)
    return enforce_gate(
        report_store.results(date), f"The quality suite of {date}", strict
    )


def report_all_releases(
    layers: Layers,
    lake: Lake,
    expected: Expectations = Expectations(),
    clock: datetime | None = None,
) -> DataFrame:
    """Write a quality report for every silver snapshot and return the summaries."""
    clock = resolve_utc_time(clock)
    jobs = (
        partial(
            gate_quality,
            layers,
            lake,
            date,
            strict=False,
            expected=expected,
            clock=clock,
        )
        for date in layers.silver.dates()
    )
    run_in_parallel(lake.spark, jobs)
    return QualityReportStore(lake).summaries()


def compute_release_metrics(layers: Layers) -> DataFrame:
    """Compute the check statistics for every silver snapshot, to track quality over time."""
    tables = read_release_tables(layers, *layers.silver.dates())
    required_stats = get_required_stats(
        build_suite_checks(tables[figures.TABLE_UNDER_TEST])
    )
    return figures.measure(tables, required_stats, [SNAPSHOT_DATE]).selectExpr(
        f"{SNAPSHOT_DATE} AS ingestion_date",
        "silver_rows",
        "negative_cantidad AS negative_rows",
        "invalid_mes AS invalid_month_rows",
        "min_anio AS min_year",
        "max_anio AS max_year",
        "silver_total",
        "duplicate_combinations",
        *(stat.name for stat in figures.CATALOG_CARDINALITIES),
        "bronze_rows",
        "bronze_total_raw",
        "negative_sentinel_rows",
        "quarantined_rows",
        "quarantined_total",
        f"{figures.EXPECTED_SILVER_ROWS} AS expected_silver_rows",
        f"{figures.TOTAL_DIFFERENCE} AS difference",
    )
