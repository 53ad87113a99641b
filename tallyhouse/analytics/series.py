"""Monthly time series analytics over a silver snapshot.

A month without rows is treated as unreported, not as zero. Rows are aggregated by month before any
window function, so a window partition holds one row per calendar month regardless of how many
input rows the municipality has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    greatest,
    lag,
    lit,
    regr_slope,
    size,
    sqrt,
    when,
)

from tallyhouse.functions.numbers import exact, percent
from tallyhouse.functions.periods import month_index, month_from_index, year_from_index
from tallyhouse.operators.months import aggregate_by_month
from tallyhouse.operators.reshape import filter_not_null
from tallyhouse.schema import FIRST_YEAR

MUNICIPALITY_KEYS = ("clave_municipio",)
MUNICIPALITY_OFFENCE_KEYS = ("clave_municipio", "tipo_delito")

# A spike exceeds the baseline mean by more than this many standard deviations (stddev floor: 1).
SPIKE_STDDEV_THRESHOLD = 3


def reported(silver: DataFrame, *keys: str) -> DataFrame:
    """Filter to rows with a valid period, a non-negative count and non-null ``keys``."""
    valid_condition = f"anio >= {FIRST_YEAR} AND mes BETWEEN 1 AND 12 AND cantidad >= 0"
    return filter_not_null(silver.filter(valid_condition), *keys)


def build_monthly_series(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum counts into a ``total`` per ``keys``, ``anio`` and ``mes``, partitioned by ``keys``."""
    aggs = {"total": ("sum", "cantidad")}
    series = aggregate_by_month(
        reported(silver, *keys), [*keys, "anio"], aggs, cluster_by=keys
    )
    return series.select(*keys, "anio", "mes", "total")


def year_over_year(silver: DataFrame) -> DataFrame:
    """Compare each month with the same month of the previous year, if that month was reported."""
    same_month_window = Window.partitionBy(*MUNICIPALITY_OFFENCE_KEYS, "mes").orderBy(
        "anio"
    )
    has_prior_year = lag("anio").over(same_month_window) == col("anio") - 1
    return (
        build_monthly_series(silver, MUNICIPALITY_OFFENCE_KEYS)
        .withColumn(
            "prior_total", when(has_prior_year, lag("total").over(same_month_window))
        )
        .withColumn("delta", col("total") - col("prior_total"))
        .withColumn("delta_pct", percent("delta", "prior_total"))
    )


def rolling_years(silver: DataFrame) -> DataFrame:
    """Compute rolling 12-calendar-month and year-to-date totals for each municipality."""
    window = Window.partitionBy(*MUNICIPALITY_KEYS).orderBy(month_index())
    rolling_window = window.rangeBetween(-11, 0)
    ytd_window = Window.partitionBy(*MUNICIPALITY_KEYS, "anio").orderBy("mes")
    rolling_total = F.sum("total").over(rolling_window)
    n_months = count("*").over(rolling_window)
    return build_monthly_series(silver, MUNICIPALITY_KEYS).withColumns(
        {
            "rolling_total": rolling_total,
            "months_reported": n_months.cast("int"),
            "rolling_mean": rolling_total / n_months,
            "year_to_date": F.sum("total").over(ytd_window),
        }
    )


def find_reporting_gaps(silver: DataFrame) -> DataFrame:
    """Find ranges of unreported months between two reported months of a municipality."""
    window = Window.partitionBy(*MUNICIPALITY_KEYS).orderBy("anio", "mes")
    candidate_gaps = build_monthly_series(silver, MUNICIPALITY_KEYS).select(
        *MUNICIPALITY_KEYS,
        (lag(month_index()).over(window) + 1).alias("first"),
        (month_index() - 1).alias("last"),
    )
    gap_start, gap_end = col("first"), col("last")
    return candidate_gaps.filter(gap_start <= gap_end).select(
        *MUNICIPALITY_KEYS,
        year_from_index(gap_start).alias("from_anio"),
        month_from_index(gap_start).alias("from_mes"),
        year_from_index(gap_end).alias("to_anio"),
        month_from_index(gap_end).alias("to_mes"),
        (gap_end - gap_start + 1).alias("months"),
    )


def fit_linear_trends(silver: DataFrame, min_months: int = 12) -> DataFrame:
    """Fit a least-squares ``slope`` (offences per month) to series of at least ``min_months``."""
    trends = (
        build_monthly_series(silver, MUNICIPALITY_OFFENCE_KEYS)
        .groupBy(*MUNICIPALITY_OFFENCE_KEYS)
        .agg(
            count("*").alias("months"),
            avg("total").alias("mean_total"),
            regr_slope("total", month_index()).alias("slope"),
        )
    )
    return trends.filter(col("months") >= min_months)


def _is_spike(value: Column, n: Column, sum_x: Column, sum_sq: Column) -> Column:
    """Test for a spike against ``n`` baseline values, squaring both sides to stay in integers."""
    excess = n * value - sum_x
    scaled_var = exact(n) * sum_sq - exact(sum_x) * sum_x
    above_threshold = (
        exact(excess) * excess * (n - 1) > scaled_var * n * SPIKE_STDDEV_THRESHOLD**2
    )
    return (excess > n * SPIKE_STDDEV_THRESHOLD) & above_threshold


def spikes(silver: DataFrame, min_baseline_months: int = 6) -> DataFrame:
    """Detect monthly spikes, using the reported months among the previous 12 as the baseline."""
    baseline_window = (
        Window.partitionBy(*MUNICIPALITY_OFFENCE_KEYS)
        .orderBy(month_index())
        .rangeBetween(-12, -1)
    )
    baselines = build_monthly_series(silver, MUNICIPALITY_OFFENCE_KEYS).withColumns(
        {
            "baseline": collect_list("total").over(baseline_window),
            "summed": F.sum("total").over(baseline_window),
        }
    )
    value = col("total")
    n = size("baseline")
    sum_x = col("summed")
    sum_sq = aggregate("baseline", exact(lit(0)), lambda acc, x: acc + exact(x) * x)
    variance = (exact(n) * sum_sq - exact(sum_x) * sum_x).cast("double") / (n * (n - 1))
    spikes_df = baselines.filter(
        (n >= min_baseline_months) & _is_spike(value, n, sum_x, sum_sq)
    )
    return spikes_df.select(
        *MUNICIPALITY_OFFENCE_KEYS,
        "anio",
        "mes",
        "total",
        n.alias("baseline_months"),
        (sum_x / n).alias("baseline_mean"),
        ((value - sum_x / n) / greatest(sqrt(variance), lit(1.0))).alias("z_score"),
    )


def baselines_without_spikes(silver: DataFrame) -> DataFrame:
    """Compute each series' baseline after iteratively removing spikes (upper sigma clipping).

    Only the largest values can be spikes, and removing one lowers the threshold for the next.
    Clipping therefore converges at the largest value that is not a spike among the values up to and
    including itself, which a single cumulative pass can find.
    """
    value_counts = (
        build_monthly_series(silver, MUNICIPALITY_OFFENCE_KEYS)
        .groupBy(*MUNICIPALITY_OFFENCE_KEYS, "total")
        .count()
    )
    cumulative_window = Window.partitionBy(*MUNICIPALITY_OFFENCE_KEYS).orderBy("total")
    value, n_months = col("total"), col("count")
    cumulative = value_counts.withColumns(
        {
            "n": F.sum(n_months).over(cumulative_window),
            "summed": F.sum(n_months * value).over(cumulative_window),
            "squares": F.sum(exact(value) * value * n_months).over(cumulative_window),
        }
    )
    is_inlier = ~_is_spike(value, col("n"), col("summed"), col("squares"))
    # All three columns increase with the value, so their maxima over inliers come from one row.
    baseline_count, baseline_sum, baseline_max = (
        F.max(when(col("stable"), col(name))) for name in ("n", "summed", "total")
    )
    return (
        cumulative.withColumn("stable", is_inlier)
        .groupBy(*MUNICIPALITY_OFFENCE_KEYS)
        .agg(
            baseline_count.alias("months_kept"),
            (F.max("n") - baseline_count).alias("months_dropped"),
            (baseline_sum / baseline_count).alias("baseline_mean"),
            baseline_max.alias("baseline_max"),
        )
    )
