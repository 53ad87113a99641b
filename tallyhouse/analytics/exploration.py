"""Exploratory analysis of a long-format table: profiling, rankings, concentration and seasonality.

Grouping keys are matched exactly, without normalization, and rows with a null key are excluded.
The measure column is a parameter, so the same analyses run on the monthly table or on silver.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    when,
)

from tallyhouse.functions.numbers import sum_across_months, percent, total
from tallyhouse.functions.periods import epoch_seconds, month_label
from tallyhouse.functions.text import place_label
from tallyhouse.operators import distribution, profile, ranking
from tallyhouse.operators.reshape import (
    PIVOT_MONTHS,
    pivot_months,
    outer_join_all,
    filter_not_null,
)

MEASURE_COL = "incidencia"
HOMICIDE = "Homicidio"


def overview(monthly: DataFrame) -> DataFrame:
    """Return a one-row summary of table size and the locations, types and months covered."""
    dimension_cols = {
        "states": "entidad",
        "municipalities": "cvegeo",
        "offence_types": "tipo_delito",
    }
    months = array_join(sort_array(collect_list("mes")).cast("array<string>"), ",")
    column_count = lit(len(monthly.columns))
    return outer_join_all(
        [
            monthly.agg(
                count("*").alias("row_count"), column_count.alias("column_count")
            ),
            profile.count_distinct_values(monthly, dimension_cols),
            profile.months_covered(monthly).agg(months.alias("months_covered")),
        ]
    )


def description(monthly: DataFrame, times: str | None = None) -> DataFrame:
    """Return summary statistics for numeric columns, dates (epoch seconds) and positive counts."""
    variables = {
        "anio": "anio",
        "mes": "mes",
        MEASURE_COL: MEASURE_COL,
        "fecha": epoch_seconds("fecha"),
        f"{MEASURE_COL}_positive": when(col(MEASURE_COL) > 0, col(MEASURE_COL)),
    }
    stddev = when(col("variable") != "fecha", col("stddev"))
    return distribution.describe(monthly, variables, times).withColumn("stddev", stddev)


def data_quality(long: DataFrame, measure: str = MEASURE_COL) -> DataFrame:
    """Return a one-row summary of null values, duplicate rows and the share of zero counts."""
    null_cells = sum(map(profile.null_count, long.columns)).alias("null_cells")
    counts = long.agg(
        count("*").alias("row_count"), null_cells, *profile.zero_share_exprs(measure)
    )
    metrics = outer_join_all([counts, profile.duplicate_rows(long)])
    return metrics.select(*counts.columns[:2], "duplicate_rows", *counts.columns[2:])


def positive_histogram(
    long: DataFrame,
    measure: str = MEASURE_COL,
    bins: int = 100,
    times: str | None = None,
) -> DataFrame:
    """Compute a histogram of positive counts; zeros are excluded as they would dominate it."""
    return distribution.histogram(long.filter(col(measure) > 0), measure, bins, times)


def positive_box_stats(
    long: DataFrame, measure: str = MEASURE_COL, times: str | None = None
) -> DataFrame:
    """Compute box plot statistics for positive counts."""
    return distribution.box_stats(long.filter(col(measure) > 0), measure, times)


def month_totals(monthly: DataFrame) -> DataFrame:
    """Return the total for each calendar month, sorted by month."""
    keys = ["mes", "mes_nombre"]
    return ranking.sort_rows(
        monthly.groupBy(*keys).agg(total(MEASURE_COL).alias("total")), keys
    )


def state_ranking(long: DataFrame, measure: str = MEASURE_COL) -> DataFrame:
    """Rank all states by total in ascending order."""
    return ranking.with_row_number(
        ranking.sum_by_group(long, ["entidad"], measure), ["total", "entidad"]
    )


def state_ranking_for_type(
    long: DataFrame, offence_type: str = HOMICIDE, measure: str = MEASURE_COL
) -> DataFrame:
    """Return ``state_ranking`` for rows that exactly match ``offence_type``."""
    return state_ranking(long.filter(col("tipo_delito") == offence_type), measure)


def leading_municipalities(monthly: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` municipalities by total, sorted ascending for a bar chart."""
    keys = ["cvegeo", "municipio", "entidad"]
    label = place_label("municipio", "entidad").alias("label")
    top_municipalities = ranking.top_k_groups(monthly, keys, MEASURE_COL, k)
    return top_municipalities.select("position", *keys, label, "total").orderBy(
        desc("position")
    )


def leading_types(
    long: DataFrame, k: int = 15, measure: str = MEASURE_COL
) -> DataFrame:
    """Return the top ``k`` offence types by total, sorted ascending for a bar chart."""
    return ranking.top_k_groups(long, ["tipo_delito"], measure, k).orderBy(
        desc("position")
    )


def shares(
    long: DataFrame, key: str = "bien_juridico", measure: str = MEASURE_COL
) -> DataFrame:
    """Return each group's total and percentage of the grand total, largest first."""
    return ranking.compute_pareto_curve(long, [key], measure).select(
        "position", key, "total", "pct"
    )


def pareto_curve(
    long: DataFrame, key: str = "entidad", measure: str = MEASURE_COL
) -> DataFrame:
    """Return each group's total and cumulative percentage of the grand total, largest first."""
    return ranking.compute_pareto_curve(long, [key], measure).select(
        "position", key, "total", "pct_acum"
    )


def leading_types_by_month(
    long: DataFrame, k: int = 5, measure: str = MEASURE_COL
) -> DataFrame:
    """Return monthly totals for the top ``k`` offence types."""
    monthly_totals = long.groupBy("mes", "tipo_delito").agg(
        total(measure).alias("total")
    )
    top_types = ranking.filter_top_groups(monthly_totals, ["tipo_delito"], "total", k)
    return top_types.withColumn("mes_label", month_label("mes"))


def _pivot_by_month(long: DataFrame, key: str, measure: str) -> DataFrame:
    matrix = pivot_months(filter_not_null(long, key), [key], measure)
    return matrix.withColumn("total", sum_across_months("{cell}", PIVOT_MONTHS))


def state_month_matrix(long: DataFrame, measure: str = MEASURE_COL) -> DataFrame:
    """Return a state-by-month pivot table, ranked by state total in ascending order."""
    matrix = _pivot_by_month(long, "entidad", measure)
    return ranking.with_row_number(matrix, ["total", "entidad"]).drop("total")


def seasonality(long: DataFrame, k: int = 10, measure: str = MEASURE_COL) -> DataFrame:
    """Return each month's percentage of the type's total for the top ``k`` offence types."""
    matrix = _pivot_by_month(
        long.filter("mes BETWEEN 1 AND 12"), "tipo_delito", measure
    )
    top_types = matrix.orderBy(desc("total"), "tipo_delito").limit(k)
    month_pct_cols = (percent(month, "total").alias(month) for month in PIVOT_MONTHS)
    return top_types.select("tipo_delito", "total", *month_pct_cols)
