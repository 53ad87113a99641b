"""Monthly aggregation that shuffles one row per key and year.

A long table repeats its wide string keys twelve times a year, and nearly every row is its own
group, so a plain ``GROUP BY keys, mes`` gains nothing from partial aggregation. Grouping by the
keys alone with one accumulator per month gives the same result with a twelfth of the shuffled rows.

In such a *packed* row, each aggregate is a 12-element array and ``_filled`` is a bitmask of the
months that had rows. ``_dozen`` is 0 for months 1 to 12; out-of-range and null months go to rows
with a different ``_dozen``, so they are never dropped or merged.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from tallyhouse.functions.columns import ColumnLike, as_column, quoted
from tallyhouse.schema import MONTHS

# Output column name -> (SQL aggregate function that ignores nulls, its argument).
Aggregates = Mapping[str, tuple[str, ColumnLike]]


def pack_months(
    df: DataFrame, keys: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Aggregate by ``keys`` and the TINYINT column ``mes`` into packed rows."""
    slotted_df = df.select(
        *keys,
        expr("floor((int(mes) - 1) / 12) AS _dozen"),
        expr("coalesce(pmod(int(mes) - 1, 12), 0) AS _slot"),
        *(
            as_column(argument).alias(name)
            for name, (_, argument) in aggregates.items()
        ),
    )
    return slotted_df.groupBy(*keys, "_dozen").agg(
        expr("bit_or(shiftleft(1, _slot)) AS _filled"),
        *(
            _build_month_array(
                f"{function}(IF(_slot = {{slot}}, {quoted(name)}, NULL))"
            ).alias(name)
            for name, (function, _) in aggregates.items()
        ),
    )


def pack_wide_months(
    wide_df: DataFrame, keys: Sequence[str], agg_templates: Mapping[str, str]
) -> DataFrame:
    """Aggregate twelve month columns into packed rows, substituting each column for ``{cell}``."""
    month_arrays = (
        expr(
            f"array({', '.join(template.format(cell=month) for month in MONTHS)})"
        ).alias(name)
        for name, template in agg_templates.items()
    )
    return wide_df.groupBy(*keys).agg(
        expr("0L AS _dozen"), lit(0xFFF).alias("_filled"), *month_arrays
    )


def join_packed_months(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the null-safe full outer join of two DataFrames packed by ``keys``."""
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    array_columns = (
        name for name in union_df.columns if name not in {*keys, "_dozen", "_filled"}
    )
    return union_df.groupBy(*keys, "_dozen").agg(
        expr("bit_or(_filled) AS _filled"),
        *(F.max(name).alias(name) for name in array_columns),
    )


def regroup_packed_months(
    packed_df: DataFrame, keys: Sequence[str], agg_templates: Mapping[str, str]
) -> DataFrame:
    """Re-aggregate packed rows by different keys, applying each named SQL template per month.

    In a template, ``NAME[{slot}]`` is an existing aggregate's value for the month, and ``{filled}``
    tests whether the month is present in the packed row.
    """
    return packed_df.groupBy(*keys, "_dozen").agg(
        expr("bit_or(_filled) AS _filled"),
        *(
            _build_month_array(template).alias(name)
            for name, template in agg_templates.items()
        ),
    )


def anti_join_packed_months(
    packed_df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove from ``packed_df`` the months in ``excluded_df``, which must be packed by ``keys``."""
    # Struct comparisons are slow, so lead with a hash that resolves nearly all of them.
    join_keys = xxhash64(*keys).alias("_hash"), struct(*keys, "_dozen").alias("_key")
    masks_df = excluded_df.select(*join_keys, col("_filled").alias("_taken")).hint(
        "merge"
    )
    return (
        packed_df.select("*", *join_keys)
        .join(masks_df, ["_hash", "_key"], "left")
        .withColumn("_filled", expr("_filled & ~coalesce(_taken, 0)"))
        .filter("_filled != 0")
        .drop("_hash", "_key", "_taken")
    )


def unpack_months(packed_df: DataFrame, agg_columns: Iterable[str]) -> DataFrame:
    """Explode packed rows into one row per ``mes`` present, with its values of ``agg_columns``."""
    agg_columns = list(agg_columns)
    id_columns = (
        name
        for name in packed_df.columns
        if name not in {"_dozen", "_filled", *agg_columns}
    )
    exploded_df = packed_df.selectExpr("*", "explode(sequence(0, 11)) AS _slot")
    return exploded_df.filter("getbit(_filled, _slot) = 1").selectExpr(
        *map(quoted, id_columns),
        "tinyint(_dozen * 12 + _slot + 1) AS mes",
        *(f"{name}[_slot] AS {name}" for name in map(quoted, agg_columns)),
    )


def aggregate_by_month(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Aggregates,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by ``keys`` and the TINYINT column ``mes``, treating nulls as equal.

    ``cluster_by`` is a subset of the keys to repartition by while the rows are still packed, so
    downstream windows and aggregations on those keys avoid shuffling monthly rows.
    """
    packed_df = pack_months(df, keys, aggregates)
    return unpack_months(
        packed_df.repartition(*cluster_by) if cluster_by else packed_df, aggregates
    )


def _build_month_array(template: str) -> Column:
    month_exprs = (
        template.format(slot=slot, filled=f"getbit(_filled, {slot}) = 1")
        for slot in range(12)
    )
    return expr(f"array({', '.join(month_exprs)})")
