"""Sums, ratios and casts that behave the same with ANSI mode on or off."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    try_divide,
    when,
)

from tallyhouse.functions.columns import ColumnLike, as_column, quoted
from tallyhouse.schema import MONTHS

MEBIBYTE = 1 << 20


def total(amount: ColumnLike) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if that is 0."""
    return try_divide(as_column(numerator) * 100.0, as_column(denominator))


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator``, or 0 on null input or division by zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def exact(column: ColumnLike) -> Column:
    """Cast an integer to ``decimal(38,0)`` to multiply totals without overflow or rounding."""
    return as_column(column).cast("decimal(38,0)")


def try_parse_long(text: ColumnLike) -> Column:
    """Parse optionally signed digits as BIGINT, ignoring surrounding spaces; null if invalid."""
    text = as_column(text)
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def strict_cast(name: str, data_type: str) -> Column:
    """Cast a column, failing the job if a value cannot be converted. Nulls are preserved."""
    value = col(quoted(name))
    error_message = concat(
        lit(f"{name} does not fit {data_type}: "), value.cast("string")
    )
    cast_error = when(value.isNotNull(), raise_error(error_message))
    return coalesce(value.try_cast(data_type), cast_error)


def bytes_to_mib(size_bytes: ColumnLike) -> Column:
    """Convert bytes to MiB, rounded half-even to four decimal places."""
    return bround(as_column(size_bytes) / MEBIBYTE, 4)


def sum_across_months(sql_template: str, months: Sequence[str] = MONTHS) -> Column:
    """Sum a SQL expression across a wide row's month columns, substituting each for ``{cell}``.

    Null terms count as 0. This aggregates the monthly values without unpivoting the row.
    """
    terms = (sql_template.format(cell=quoted(month)) for month in months)
    return expr(" + ".join(f"coalesce(CAST({term} AS BIGINT), 0)" for term in terms))
