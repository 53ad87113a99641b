"""Projections, filters and reshaping between wide and long tables."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tallyhouse.errors import SchemaMismatch
from tallyhouse.functions.columns import quoted
from tallyhouse.functions.numbers import strict_cast
from tallyhouse.functions.periods import month_number
from tallyhouse.functions.text import snake_name
from tallyhouse.schema import MONTH_LABELS, MONTHS

PIVOT_MONTHS = tuple(label.lower() for label in MONTH_LABELS)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename all columns to ASCII snake_case, raising if a resulting name is empty or duplicated."""
    names = [snake_name(header) for header in df.columns]
    name_counts = Counter(names)
    invalid_headers = [
        header
        for header, name in zip(df.columns, names)
        if not name or name_counts[name] > 1
    ]
    if invalid_headers:
        raise SchemaMismatch(
            f"These headers give an empty or a shared name: {invalid_headers}"
        )
    return df.toDF(*names)


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the ``required`` columns missing from ``df``, in order. Only names are compared."""
    existing_columns = set(df.columns)
    return [name for name in required if name not in existing_columns]


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaMismatch`` listing every missing column."""
    if missing := missing_columns(df, required):
        raise SchemaMismatch(f"Missing columns: {', '.join(missing)}")
    return df


def conform_columns(
    df: DataFrame, renames: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Apply ``renames``, then select exactly ``columns`` in the given order."""
    return require_columns(df.withColumnsRenamed(dict(renames)), columns).select(
        *map(quoted, columns)
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``types``. A value that does not fit fails the job; nulls are preserved."""
    required_casts = set(types.items()) - set(df.dtypes)
    return df.withColumns(
        {name: strict_cast(name, dtype) for name, dtype in required_casts}
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def distinct_combinations(df: DataFrame, *columns: str) -> DataFrame:
    """Select and deduplicate ``columns``, as a cheap first step before an expensive aggregation.

    The optimizer removes a plain ``distinct`` before duplicate-insensitive aggregates like ``min``,
    even when they then sort every row. Filtering on the count keeps this step in the query plan.
    """
    counts_df = df.groupBy(*map(quoted, dict.fromkeys(columns))).agg(
        expr("count(*) AS _rows")
    )
    return counts_df.filter("_rows > 0").drop("_rows")


def unpivot_months(wide_df: DataFrame, value_column: str) -> DataFrame:
    """Unpivot the twelve months into ``mes_nombre``, ``value_column`` and ``mes``, keeping nulls."""
    id_columns = [quoted(name) for name in wide_df.columns if name not in MONTHS]
    long_df = wide_df.unpivot(id_columns, list(MONTHS), "mes_nombre", value_column)
    return long_df.withColumn("mes", month_number("mes_nombre"))


def pivot_months(
    long_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Sum ``value_column`` into all twelve columns ``ene`` to ``dic``; empty months are null."""
    monthly_sums = (
        expr(f"sum(IF(mes = {month}, {quoted(value_column)}, NULL)) AS {name}")
        for month, name in enumerate(PIVOT_MONTHS, start=1)
    )
    return long_df.groupBy(*keys).agg(*monthly_sums)


def split_invalid(long_df: DataFrame, count_column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid), where a negative or null count is invalid."""
    is_invalid = col(count_column).isNull() | (col(count_column) < 0)
    return long_df.filter(~is_invalid), long_df.filter(is_invalid)


def fill_null_counts(long_df: DataFrame, count_column: str) -> DataFrame:
    """Replace null counts with 0, leaving negative counts unchanged."""
    return long_df.withColumn(
        count_column, coalesce(count_column, lit(0)).cast("bigint")
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    union_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df


def outer_join_all(
    dfs: Sequence[DataFrame], join_keys: Sequence[str] = ()
) -> DataFrame:
    """Join DataFrames that each have one row per join key, or a single row if there are no keys.

    This is a null-safe full outer join of any number of DataFrames in a single shuffle.
    """
    if len(dfs) == 1:
        return dfs[0]
    union_df = stack(dfs)
    value_columns = (quoted(name) for name in union_df.columns if name not in join_keys)
    return union_df.groupBy(*join_keys).agg(
        *(expr(f"max({name}) AS {name}") for name in value_columns)
    )
