"""Column functions for months, monthly periods and UTC timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    expr,
    floor,
    format_string,
    lit,
    lower,
    lpad,
    make_date,
    map_from_arrays,
    pmod,
    substring_index,
    timestamp_add,
    translate,
    try_element_at,
    unix_micros,
    when,
)

from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.schema import MONTH_LABELS, MONTHS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def month_number(name: ColumnLike) -> Column:
    """Map a Spanish month name to 1-12, ignoring case; null if unrecognized."""
    name_to_number = map_from_arrays(lit(list(MONTHS)), expr("sequence(1Y, 12Y)"))
    return try_element_at(name_to_number, lower(name))


def month_label(month: ColumnLike) -> Column:
    """Map months 1-12 to the labels ``Ene`` through ``Dic``; null if out of range."""
    month = as_column(month)
    return when(
        month.between(1, 12), element_at(lit(list(MONTH_LABELS)), month.cast("int"))
    )


def _is_valid_period(year: ColumnLike, month: ColumnLike) -> Column:
    return as_column(year).between(1000, 9999) & as_column(month).between(1, 12)


def period_key(year: ColumnLike, month: ColumnLike) -> Column:
    """Format as ``YYYY-MM``; null unless the year has four digits and the month is 1-12."""
    padded_month = lpad(as_column(month).cast("string"), 2, "0")
    key = concat(as_column(year).cast("string"), lit("-"), padded_month)
    return when(_is_valid_period(year, month), key)


def period_date(year: ColumnLike, month: ColumnLike) -> Column:
    """Return the month's first day; null unless the year has four digits and the month is 1-12."""
    return when(_is_valid_period(year, month), make_date(year, month, lit(1)))


def month_index(year: ColumnLike = "anio", month: ColumnLike = "mes") -> Column:
    """Number calendar months consecutively so that windows can span year boundaries."""
    return as_column(year).cast("bigint") * 12 + as_column(month) - 1


def year_from_index(index: Column) -> Column:
    """Extract the year from a ``month_index``."""
    return floor(index / 12).cast("int")


def month_from_index(index: Column) -> Column:
    """Extract the month (1-12) from a ``month_index``."""
    return (pmod(index, 12) + 1).cast("tinyint")


def count_distinct_months() -> Column:
    """Count distinct ``mes`` values (1-12) with a bitmask aggregate to avoid a second shuffle."""
    return expr("bit_count(bit_or(shiftleft(1, mes)))")


def epoch_seconds(timestamp_ntz: ColumnLike) -> Column:
    """Convert a TIMESTAMP_NTZ to seconds since the Unix epoch, without applying a time zone."""
    return (
        (as_column(timestamp_ntz) - expr(_EPOCH)).cast("decimal(20,6)").cast("double")
    )


def _to_utc_ntz(timestamp: ColumnLike) -> Column:
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def utc_day(timestamp: ColumnLike) -> Column:
    """Format a timestamp's UTC date as ``YYYY-MM-DD``."""
    return _to_utc_ntz(timestamp).cast("date").cast("string")


def iso_utc(timestamp: ColumnLike) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, omitting a zero fraction."""
    seconds = substring_index(_to_utc_ntz(timestamp).cast("string"), ".", 1)
    micros = pmod(unix_micros(timestamp), 1_000_000)
    fraction = when(micros == 0, "").otherwise(format_string(".%06d", micros))
    return concat(translate(seconds, " ", "T"), fraction, lit("+00:00"))
