"""Forecast next year's monthly counts per municipality and offence type.

Most series are too sparse to estimate their own seasonality, so the forecast is the series' recent
level times a seasonal factor pooled over its offence type. Outliers are capped in both. The level
is exponentially weighted, with a half-life selected by backtesting on the last known year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.analytics.series import MUNICIPALITY_OFFENCE_KEYS, reported
from tallyhouse.functions.periods import month_index
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.months import pack_months
from tallyhouse.sources.scratch import pin

# Candidate half-lives in months. The first is the default when there is too little history.
HALF_LIVES = (6, 3, 12, 24)

# Pseudocount added to a seasonal factor's numerator and denominator. Shrinks rare types towards 1.
SEASONAL_PRIOR = 50

# Caps a series' weight in its type's seasonal factors at this many offences per month.
SEASONAL_WEIGHT = 20


def forecast_year(silver: DataFrame, year: int) -> DataFrame:
    """Forecast twelve months for each series reported in the prior year, using earlier years only.

    ``actual`` and ``prior`` are that month's totals in ``year`` and a year earlier, if reported.
    """
    yearly_df = pin(_build_yearly_series(silver.filter(col("anio") <= year)))
    yearly_df = lookup_join(
        yearly_df,
        _compute_seasonal_factors(yearly_df.filter(col("anio") < year)),
        ["tipo_delito"],
    )
    levels_df = _estimate_levels(
        yearly_df, year, [_select_half_life(yearly_df, year - 1)]
    )
    return levels_df.select(
        *MUNICIPALITY_OFFENCE_KEYS, "levels", "outcome", inline("before")
    ).select(
        *MUNICIPALITY_OFFENCE_KEYS,
        "mes",
        F.round(col("levels")[0] * col("factor"), 6).alias("forecast"),
        get("outcome.total", col("mes") - 1).alias("actual"),
        col("total").alias("prior"),
    )


def _build_yearly_series(silver: DataFrame) -> DataFrame:
    """Return twelve monthly ``totals`` and a median-based outlier ``ceiling`` per series and year."""
    yearly_df = pack_months(
        reported(silver, *MUNICIPALITY_OFFENCE_KEYS),
        [*MUNICIPALITY_OFFENCE_KEYS, "anio"],
        {"totals": ("sum", "cantidad")},
    )
    return (
        yearly_df.selectExpr("*", "sort_array(array_compact(totals)) AS known")
        .selectExpr("*", "known[size(known) DIV 2] AS median")
        .selectExpr(
            *MUNICIPALITY_OFFENCE_KEYS,
            "anio",
            "totals",
            "1.5D * median + 3 * sqrt(median) + 2 AS ceiling",
        )
    )


def _compute_seasonal_factors(yearly_df: DataFrame) -> DataFrame:
    """Compute each offence type's ``season``: twelve ratios of monthly counts to yearly means."""
    monthly_df = (
        yearly_df.selectExpr(
            "*", "transform(totals, n -> IF(n > ceiling, ceiling, n)) AS damped"
        )
        .selectExpr("*", "array_compact(damped) AS known")
        .selectExpr(
            "*", "aggregate(known, 0D, (sum, n) -> sum + n) / size(known) AS mean"
        )
        .selectExpr("tipo_delito", "mean", "posexplode(damped) AS (slot, n)")
    )
    weight = when(
        col("n").isNotNull(), SEASONAL_WEIGHT / greatest("mean", lit(SEASONAL_WEIGHT))
    )
    observed, expected = (
        zeroifnull(F.sum(weight * col(name))) for name in ("n", "mean")
    )
    return (
        monthly_df.groupBy("tipo_delito", "slot")
        .agg(
            ((observed + SEASONAL_PRIOR) / (expected + SEASONAL_PRIOR)).alias("factor")
        )
        .groupBy("tipo_delito")
        .agg(
            sort_array(collect_list(struct("slot", "factor")))["factor"].alias("season")
        )
    )


def _estimate_levels(
    yearly_df: DataFrame, year: int, half_lives: list[int]
) -> DataFrame:
    """Estimate each series' seasonally adjusted level before ``year`` for each half-life.

    Returns ``levels`` plus the monthly data of the prior year (``before``) and ``year`` (``outcome``).
    """
    prior_year_ceiling = F.max(when(col("anio") == year - 1, col("ceiling")))
    monthly_df = (
        yearly_df.withColumn(
            "ceiling",
            least(
                "ceiling",
                prior_year_ceiling.over(Window.partitionBy(*MUNICIPALITY_OFFENCE_KEYS)),
            ),
        )
        .selectExpr("*", "posexplode(totals) AS (slot, total)")
        .selectExpr("*", "tinyint(slot + 1) AS mes", "season[slot] AS factor")
    )

    def estimate_level(half_life: int) -> Column:
        is_training_month = (col("anio") < year) & col("total").isNotNull()
        weight = when(
            is_training_month, F.pow(0.5, (12 * year - month_index()) / half_life)
        )
        capped_total = least("total", "ceiling")
        return try_divide(F.sum(weight * capped_total), F.sum(weight * col("factor")))

    def collect_months(target_year: int) -> Column:
        month = when(col("anio") == target_year, struct("mes", "total", "factor"))
        return sort_array(collect_list(month))

    return monthly_df.groupBy(*MUNICIPALITY_OFFENCE_KEYS).agg(
        array(*map(estimate_level, half_lives)).alias("levels"),
        collect_months(year - 1).alias("before"),
        collect_months(year).alias("outcome"),
    )


def _select_half_life(yearly_df: DataFrame, year: int) -> int:
    """Return the half-life with the lowest absolute error when backtested on ``year``."""
    backtest_df = _estimate_levels(yearly_df, year, list(HALF_LIVES)).select(
        "levels", inline("outcome")
    )
    errors = backtest_df.selectExpr(
        *(
            f"round(sum(abs(total - levels[{i}] * factor)), 3)"
            for i in range(len(HALF_LIVES))
        )
    ).first()
    return min(zip(HALF_LIVES, errors), key=lambda trial: trial[1] or 0)[0]
