"""Quality gates and diagnostics as named queries. They return failures instead of raising."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.profile import duplicate_keys
from tallyhouse.operators.ranking import preview
from tallyhouse.quality import checks, figures, gates
from tallyhouse.quality.checks import FAIL, Check, run_checks
from tallyhouse.schema import GRAIN, SILVER_SCHEMA, SNAPSHOT_DATE, Expectations
from tallyhouse.sources.lake import Lake, Layers, latest_silver, open_layers


def _read_latest_release(layers: Layers) -> dict[str, DataFrame]:
    return gates.read_release_tables(layers, *layers.silver.dates()[-1:])


def _run_single_check(spark: SparkSession, data_dir: str, check: Check) -> DataFrame:
    return run_checks(_read_latest_release(open_layers(spark, data_dir)), [check]).drop(
        "position"
    )


def validate_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest bronze snapshot has its lineage columns and is not empty."""
    bronze = open_layers(spark, data_dir).bronze
    if SNAPSHOT_DATE not in bronze.read_all().columns:
        return gates.summarize_bronze_gate(bronze.read_all(), None)
    return gates.summarize_bronze_gate(
        bronze.latest(), max(bronze.dates(), default=None)
    )


def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five gate checks on the latest silver snapshot and flag the first failure."""
    layers = open_layers(spark, data_dir)
    if layers.silver.dates():
        results_df = gates.gate_silver(layers, Lake.scratch(spark), strict=False)
    else:
        results_df = run_checks(
            _read_latest_release(layers),
            gates.build_silver_checks(layers.silver.latest()),
        )
    is_first = col("position") == F.min("position").over(Window.partitionBy("status"))
    is_first_failure = (is_first & (col("status") == FAIL)).alias("first_failure")
    return results_df.select(
        "position", "check_name", "observed", "status", is_first_failure
    )


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten quality checks on the latest silver snapshot and write the report."""
    layers = open_layers(spark, data_dir)
    if layers.silver.dates():
        results_df = gates.gate_quality(layers, Lake.scratch(spark), strict=False)
    else:
        results_df = run_checks(
            _read_latest_release(layers),
            gates.build_suite_checks(layers.silver.latest()),
        )
    return results_df.drop("metrics")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a quality report for each silver snapshot and return the summaries."""
    return gates.report_all_releases(open_layers(spark, data_dir), Lake.scratch(spark))


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistics used by the quality checks for each release."""
    return gates.compute_release_metrics(open_layers(spark, data_dir))


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the latest silver snapshot in one row: row count, years, cardinalities and total."""
    stats_by_alias = {
        "row_count": figures.SILVER_ROWS,
        "first_year": figures.column_min("anio"),
        "last_year": figures.greatest("anio"),
        **dict(
            zip(
                ("states", "municipalities", "offence_types"),
                figures.CATALOG_CARDINALITIES,
            )
        ),
        "total": figures.SILVER_TOTAL,
    }
    silver_df = latest_silver(spark, data_dir)
    return figures.measure(
        {figures.TABLE_UNDER_TEST: silver_df}, stats_by_alias.values()
    ).toDF(*stats_by_alias)


def silver_duplicate_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate grain keys in the latest silver snapshot, with their min and max counts."""
    aggregations = {
        "min_cantidad": ("min", "cantidad"),
        "max_cantidad": ("max", "cantidad"),
    }
    return duplicate_keys(latest_silver(spark, data_dir), GRAIN, aggregations)


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the latest silver snapshot."""
    return preview(latest_silver(spark, data_dir), [*GRAIN, "cantidad"])


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the latest silver snapshot that violate a row-level rule."""
    return latest_silver(spark, data_dir).filter(
        " OR ".join(checks.ROW_VIOLATION_CONDITIONS.values())
    )


def negative_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the negative values in the month columns of each bronze snapshot."""
    tables = {"bronze": open_layers(spark, data_dir).bronze.read_all()}
    return figures.measure(tables, [figures.NEGATIVE_CELLS], [SNAPSHOT_DATE])


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest silver snapshot is not empty."""
    return _run_single_check(spark, data_dir, checks.not_empty())


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest silver snapshot has all required columns."""
    check = checks.required_columns(latest_silver(spark, data_dir), SILVER_SCHEMA.names)
    return _run_single_check(spark, data_dir, check)


def check_no_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest silver snapshot has no nulls."""
    return _run_single_check(spark, data_dir, checks.no_nulls(SILVER_SCHEMA.names))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest silver snapshot has no negative counts."""
    return _run_single_check(spark, data_dir, checks.non_negative("cantidad"))


def check_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that months in the latest silver snapshot are between 1 and 12."""
    return _run_single_check(spark, data_dir, checks.month_range())


def check_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest silver snapshot has no years before the start of the series."""
    return _run_single_check(
        spark, data_dir, checks.year_range(Expectations().first_year)
    )


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest silver snapshot has no duplicate grain keys."""
    return _run_single_check(spark, data_dir, checks.unique_grain(GRAIN))


def check_catalog_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest silver snapshot has the expected state and municipality counts."""
    return _run_single_check(
        spark, data_dir, checks.catalog_cardinality(Expectations())
    )


def check_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest silver and quarantine row counts with the unpivoted bronze row count."""
    return _run_single_check(spark, data_dir, checks.row_reconciliation())


def check_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest silver and quarantine totals with the bronze total."""
    return _run_single_check(spark, data_dir, checks.total_reconciliation())
