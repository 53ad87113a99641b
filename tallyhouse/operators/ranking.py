"""Sorting, ranking, top-k and Pareto curves. Ties are always broken by ascending key."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
)

from tallyhouse.functions.columns import ColumnLike
from tallyhouse.functions.numbers import exact, percent, total
from tallyhouse.operators.reshape import filter_not_null
from tallyhouse.operators.running import with_running_totals


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending, with nulls last and strings ordered by code point."""
    return df.orderBy(*map(asc_nulls_last, keys))


def top_k_rows(df: DataFrame, order_by: Sequence[ColumnLike], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits only its local top k."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def preview(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return the first ``k`` rows of ``columns`` sorted ascending, regardless of storage layout."""
    return top_k_rows(df.select(*columns), list(map(asc_nulls_last, columns)), k)


def sum_by_group(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Sum ``measure`` per group as ``total``, excluding rows with a null key."""
    return filter_not_null(df, *keys).groupBy(*keys).agg(total(measure).alias("total"))


def top_k_groups(df: DataFrame, keys: Sequence[str], measure: str, k: int) -> DataFrame:
    """Return the top ``k`` groups by ``total``; ``position`` 1 is the largest."""
    return top_k_rows(sum_by_group(df, keys, measure), [desc("total"), *keys], k)


def filter_top_groups(
    df: DataFrame, keys: Sequence[str], measure: str, k: int
) -> DataFrame:
    """Keep the rows that belong to the top ``k`` groups. Only those k keys are broadcast."""
    top_keys_df = top_k_groups(df, keys, measure, k).select(*keys)
    return df.join(broadcast(top_keys_df), list(keys), "semi").select(*df.columns)


def top_k_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    Spark also applies the limit before the shuffle, so a skewed group sends only k rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def with_row_number(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Add a 1-based row number, ``position``, in the given order."""
    return with_running_totals(df, {"position": lit(1)}, order_by).select(
        "position", *df.columns
    )


def compute_pareto_curve(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rank groups by descending total, with their share and cumulative share of the grand total.

    Returns ``position``, the keys, ``total``, ``pct`` and ``pct_acum``, plus the integers
    ``running`` and ``running_overall`` for exact comparisons. Tied groups accumulate one at a time.
    """
    curve_df = with_running_totals(
        sum_by_group(df, keys, measure),
        {"position": lit(1), "running": col("total")},
        [desc("total"), *keys],
    )
    return curve_df.select(
        "position",
        *keys,
        "total",
        percent("total", "running_overall").alias("pct"),
        percent("running", "running_overall").alias("pct_acum"),
        "running",
        "running_overall",
    )


def compute_pareto_cutoff(curve_df: DataFrame, threshold_pct: float = 80) -> DataFrame:
    """Return one row with the ``groups`` count and ``cutoff`` of a ``compute_pareto_curve`` result.

    The cutoff is the number of top groups needed to exceed the threshold: one more than the number
    whose cumulative share is at or below it.
    """
    count_within_threshold = count_if(_is_share_at_most(threshold_pct))
    return curve_df.agg(
        count("*").alias("groups"), (count_within_threshold + 1).alias("cutoff")
    )


def _is_share_at_most(threshold_pct: float) -> Column:
    threshold = Fraction(str(threshold_pct)) / 100
    grand_total = exact("running_overall")
    excess = (
        exact("running") * threshold.denominator - grand_total * threshold.numerator
    )
    return ((grand_total > 0) & (excess <= 0)) | ((grand_total < 0) & (excess >= 0))
