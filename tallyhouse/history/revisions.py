"""Detect changes between consecutive releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import sum_across_months, percent, total
from tallyhouse.operators.months import aggregate_by_month
from tallyhouse.operators.reshape import stack, filter_not_null
from tallyhouse.schema import GRAIN, SNAPSHOT_DATE, YEAR_GRAIN
from tallyhouse.sources.snapshots import SnapshotReader


def compare_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two silver snapshots by cell; ``change`` is added, removed, revised or null if equal."""
    snapshots = {"old_cantidad": old_df, "new_cantidad": new_df}
    combined = stack(
        filter_not_null(snapshot, *GRAIN, "cantidad").select(
            *GRAIN, col("cantidad").alias(name)
        )
        for name, snapshot in snapshots.items()
    )
    cells = aggregate_by_month(
        combined, YEAR_GRAIN, {name: ("sum", name) for name in snapshots}
    )
    old_count, new_count = map(col, snapshots)
    change_type = (
        when(old_count.isNull(), "added")
        .when(new_count.isNull(), "removed")
        .when(old_count != new_count, "revised")
    )
    return cells.select(
        *GRAIN,
        change_type.alias("change"),
        *snapshots,
        (zeroifnull(new_count) - zeroifnull(old_count)).alias("delta"),
    )


def find_changed_cells(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the cells that differ between two silver snapshots."""
    return filter_not_null(compare_snapshots(old_df, new_df), "change")


def revisions_by_period(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Summarize changes by calendar month, to distinguish stable months from provisional ones.

    ``churn_pct`` uses absolute deltas, since increases and decreases can cancel out in the total.
    """
    change_types = ("added", "removed", "revised")
    return (
        compare_snapshots(old_df, new_df)
        .groupBy("anio", "mes")
        .agg(
            count("*").alias("cells"),
            *(
                count_if(col("change") == change).alias(change)
                for change in change_types
            ),
            total("old_cantidad").alias("old_total"),
            total("new_cantidad").alias("new_total"),
            percent(F.sum(F.abs("delta")), total("old_cantidad")).alias("churn_pct"),
        )
    )


def find_revised_yearly_totals(bronze: SnapshotReader) -> DataFrame:
    """Find the yearly municipality totals changed by each release; missing totals count as 0."""
    dates = bronze.dates()
    release_dates = lit(dates).cast("array<string>")
    yearly_totals = (
        filter_not_null(bronze.read(*dates), "cve_municipio", "ano")
        .groupBy(SNAPSHOT_DATE, "cve_municipio", "ano")
        .agg(F.sum(sum_across_months("greatest({cell}, 0)")).alias("reported"))
    )
    # Each total is used twice: as the current value for its release and as the next one's previous.
    release_index = array_position(release_dates, col(SNAPSHOT_DATE)) - 1
    comparison = (
        yearly_totals.withColumn(
            "release", explode(array(release_index, release_index + 1))
        )
        .filter(col("release").between(1, len(dates) - 1))
        .groupBy("release", "cve_municipio", "ano")
        .agg(
            total(when(col("release") != release_index, col("reported"))).alias(
                "previous_total"
            ),
            total(when(col("release") == release_index, col("reported"))).alias(
                "total"
            ),
        )
    )
    delta = col("total") - col("previous_total")
    return comparison.filter(delta != 0).select(
        release_dates[col("release")].alias("ingestion_date"),
        col("cve_municipio").alias("clave_municipio"),
        col("ano").alias("anio"),
        release_dates[col("release") - 1].alias("previous_date"),
        "previous_total",
        "total",
        delta.alias("delta"),
        percent(delta, "previous_total").alias("delta_pct"),
    )
