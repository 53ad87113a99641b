"""Exact statistics of a column's distribution.

Rows are first aggregated to one per distinct value, which greatly reduces count data. Quantiles
are then computed from cumulative frequencies, so no task ever holds all of a group's values.
For pre-aggregated input, ``times`` names the column holding each row's frequency.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    expr,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.functions.numbers import exact, percent, total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import stack
from tallyhouse.operators.running import with_running_totals
from tallyhouse.sources.scratch import pin

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's rule: an outlier lies more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 1.5


def count_frequencies(
    df: DataFrame, value_col: str, by: Sequence[str] = (), times: str | None = None
) -> DataFrame:
    """Return the row count ``n`` for each distinct non-null value of ``value_col``."""
    non_null_df = df.filter(col(value_col).isNotNull())
    frequency = F.sum(times) if times else count("*")
    return non_null_df.groupBy(*by, col(value_col).alias("value")).agg(
        frequency.alias("n")
    )


def compute_quartiles(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Linearly interpolate ``q1``, ``median`` and ``q3``: 1, 2, 3, 10 give 1.75, 2.5, 4.75."""
    return (
        _with_cumulative_counts(count_frequencies(df, value_col, by), by)
        .groupBy(*by)
        .agg(*_quartile_exprs())
    )


def describe(
    df: DataFrame, variables: Mapping[str, ColumnLike], times: str | None = None
) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and quartiles of each named expression."""
    names = list(variables)
    values = array(
        *(as_column(variable).cast("double") for variable in variables.values())
    )
    long_df = df.select(
        posexplode(values).alias("place", "value"), *filter(None, [times])
    )
    cumulative_df = with_running_totals(
        count_frequencies(long_df, "value", ["place"], times),
        {"rank": col("n"), "mass": col("n") * col("value")},
        ["value"],
        ["place"],
    )
    # Ensure that a variable with no non-null values still gets an output row.
    all_variables_df = df.sparkSession.range(len(names), numPartitions=1).selectExpr(
        "int(id) AS place"
    )

    mean = col("mass_overall") / col("rank_overall")
    sum_of_squares = F.sum(col("n") * F.pow(col("value") - mean, 2))
    stats_df = (
        stack([cumulative_df, all_variables_df])
        .groupBy("place")
        .agg(
            total("n").alias("n"),
            F.max(mean).alias("mean"),
            sqrt(try_divide(sum_of_squares, F.sum("n") - 1)).alias("stddev"),
            F.min("value").alias("min_value"),
            *_quartile_exprs(),
            F.max("value").alias("max_value"),
        )
    )
    return stats_df.select(
        lit(names)[col("place")].alias("variable"), *stats_df.columns[1:]
    )


def histogram(
    df: DataFrame, value_col: str, bins: int = 100, times: str | None = None
) -> DataFrame:
    """Return the non-empty equal-width bins between an integer column's minimum and maximum.

    Binning uses integer arithmetic. Edge values go to the upper bin; the last includes the maximum.
    """
    counts_df = pin(count_frequencies(df, value_col, times=times))
    min_value, max_value = (
        bound or 0 for bound in counts_df.agg(F.min("value"), F.max("value")).first()
    )
    span = max_value - min_value
    bin_index = call_function(
        "div", (exact("value") - min_value) * bins, expr(f"{span or 1}BD")
    )
    bin_number = least(bin_index + 1, lit(bins)).cast("int").alias("bin")
    binned_df = counts_df.groupBy(bin_number).agg(F.sum("n").alias("n"))
    return binned_df.select(
        "bin",
        (min_value + (col("bin") - 1) * float(span) / bins).alias("lo"),
        (min_value + col("bin") * float(span) / bins).alias("hi"),
        "n",
    )


def box_stats(df: DataFrame, value_col: str, times: str | None = None) -> DataFrame:
    """Return one row of box plot statistics. Whiskers are the min and max within the IQR fences."""
    cumulative_df = _with_cumulative_counts(
        count_frequencies(df, value_col, times=times)
    )
    quartile_row = cumulative_df.agg(*_quartile_exprs()).first()
    quartiles = {name: lit(quartile_row[name]).cast("double") for name in QUARTILES}
    is_outlier = _is_iqr_outlier(col("value"), quartiles["q1"], quartiles["q3"])
    return cumulative_df.agg(
        total("n").alias("n"),
        *(quartile.alias(name) for name, quartile in quartiles.items()),
        F.min(when(~is_outlier, col("value"))).alias("whisker_low"),
        F.max(when(~is_outlier, col("value"))).alias("whisker_high"),
        total(when(is_outlier, col("n"))).alias("outliers"),
    )


def find_iqr_outliers(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return the rows outside their group's IQR fences, with that group's ``q1`` and ``q3``."""
    joined_df = lookup_join(df, compute_quartiles(df, value_col, by).drop("median"), by)
    return joined_df.filter(_is_iqr_outlier(col(value_col), col("q1"), col("q3")))


def with_percentile_tiers(
    df: DataFrame, value_col: str, by: Sequence[str] = (), num_tiers: int = 5
) -> DataFrame:
    """Add each row's ``percentile`` (percentage of its group with a smaller value) and ``tier``.

    Tiers are equal-width percentile bands, numbered from 1. Ties get the same percentile and tier.
    """
    df = pin(df)
    count_below = "(rank - n)"
    percentiles_df = _with_cumulative_counts(
        count_frequencies(df, value_col, by), by
    ).select(
        *by,
        col("value").alias(value_col),
        percent(expr(count_below), "rank_overall").alias("percentile"),
        expr(f"int(1 + {num_tiers:d} * {count_below} DIV rank_overall) AS tier"),
    )
    return lookup_join(df, percentiles_df, [*by, value_col]).select(
        *df.columns, "percentile", "tier"
    )


def _with_cumulative_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return with_running_totals(counts_df, {"rank": col("n")}, ["value"], by)


def _quartile_exprs() -> list[Column]:
    return [
        _quantile_expr(probability).alias(name)
        for name, probability in QUARTILES.items()
    ]


def _quantile_expr(probability: float) -> Column:
    """Build a quantile aggregate. Position i holds the smallest value with cumulative count > i."""
    position = f"{probability}D * (rank_overall - 1)"
    lower = f"min(IF(rank > floor({position}), double(value), NULL))"
    upper = f"min(IF(rank > ceil({position}), double(value), NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")


def _is_iqr_outlier(value: Column, q1: Column, q3: Column) -> Column:
    margin = IQR_MULTIPLIER * (q3 - q1)
    return (value < q1 - margin) | (value > q3 + margin)
