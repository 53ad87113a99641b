"""Process the link table at yearly grain, with months packed into each row.

Link keys are hashes, so they compress poorly and provide no data locality. Grouping and comparison
therefore run on packed yearly rows per municipality and offence class, and link keys are computed
last, only for the remaining rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, expr, lit

from tallyhouse.operators.months import (
    Aggregates,
    pack_months,
    regroup_packed_months,
    unpack_months,
)
from tallyhouse.vault.model import (
    LINK_KEY,
    LINKED_KEYS,
    MUNICIPALITY_HUB,
    OFFENCE_HUB,
    link_hash,
)
from tallyhouse.vault.recurring import with_period_key

SERIES_KEY = (MUNICIPALITY_HUB.hashkey, OFFENCE_HUB.hashkey)
LINK_YEAR_KEY = (*SERIES_KEY, "_year")


def aggregate_by_period(
    df: DataFrame, keys: Sequence[str], aggregates: Aggregates | None = None
) -> DataFrame:
    """Aggregate by ``keys`` and ``anio_mes`` into packed yearly rows.

    ``anio_mes`` is the period key, regardless of ``mes``. ``_year`` is the prefix before a valid
    two-digit month suffix, or the whole string if there is no such suffix.
    """
    has_valid_month = (
        f"right(anio_mes, 2) IN {tuple(f'{month:02d}' for month in range(1, 13))}"
    )
    parsed_df = df.withColumns(
        {
            "mes": expr(f"IF({has_valid_month}, tinyint(right(anio_mes, 2)), NULL)"),
            "_year": expr(
                f"IF({has_valid_month}, left(anio_mes, length(anio_mes) - 2), anio_mes)"
            ),
        }
    )
    return pack_months(parsed_df, [*keys, "_year"], aggregates or {})


def aggregate_link_years(
    silver_df: DataFrame,
    group_by: Sequence[str] = (),
    aggregates: Aggregates | None = None,
) -> DataFrame:
    """Aggregate silver to one row per ``LINK_YEAR_KEY``, business key variant and ``group_by``.

    Hub keys are hashed after aggregation, only once per output row.
    """
    business_keys = [*MUNICIPALITY_HUB.key_columns, *OFFENCE_HUB.key_columns]
    yearly_df = aggregate_by_period(silver_df, [*business_keys, *group_by], aggregates)
    return yearly_df.select("*", MUNICIPALITY_HUB.hash(), OFFENCE_HUB.hash()).drop(
        *business_keys
    )


def deduplicate_link_years(yearly_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate packed rows so each link key appears once, aggregating over its source rows.

    A link year with a single row stays packed. Only those with multiple rows are exploded by month.
    """
    flagged_df = yearly_df.withColumn(
        "_shared", count("*").over(Window.partitionBy(*LINK_YEAR_KEY)) > 1
    )
    month_masks = ", ".join(str(1 << bit) for bit in range(12))
    exploded_df = flagged_df.selectExpr(
        "*", f"explode(IF(_shared, array({month_masks}), array(-1))) AS _part"
    )
    populated_df = exploded_df.withColumn("_filled", expr("_filled & _part")).filter(
        "_filled != 0"
    )
    return populated_df.groupBy(*LINK_YEAR_KEY, "_dozen", "_filled").agg(*aggregates)


def link_rows(yearly_df: DataFrame, agg_exprs: Mapping[str, str]) -> DataFrame:
    """Unpack yearly rows to one row per link key, with hash keys, ``anio_mes`` and aggregates."""
    monthly_df = unpack_months(
        regroup_packed_months(yearly_df, LINK_YEAR_KEY, agg_exprs), agg_exprs
    )
    return with_link_keys(monthly_df).select(
        LINK_KEY, *LINKED_KEYS, "anio_mes", *agg_exprs
    )


def with_link_keys(monthly_df: DataFrame) -> DataFrame:
    """Add ``anio_mes``, the period key and the link key to rows unpacked from link years."""
    return with_period_key(with_period_column(monthly_df)).select("*", link_hash())


def with_period_column(monthly_df: DataFrame) -> DataFrame:
    """Rebuild ``anio_mes`` on the unpacked output of ``aggregate_by_period``."""
    return monthly_df.selectExpr(
        "*", "concat(_year, coalesce(lpad(mes, 2, '0'), '')) AS anio_mes"
    )


def get_link_key_variants(silver_df: DataFrame) -> DataFrame:
    """Return each variant of a link's business keys, with its ``occurrences`` and link key."""
    business_keys = [*MUNICIPALITY_HUB.key_columns, *OFFENCE_HUB.key_columns]
    yearly_df = aggregate_by_period(
        silver_df, business_keys, {"occurrences": ("count", lit(1))}
    )
    monthly_df = unpack_months(
        yearly_df.select("*", MUNICIPALITY_HUB.hash(), OFFENCE_HUB.hash()),
        ["occurrences"],
    )
    return with_link_keys(monthly_df).select(
        *business_keys, "anio_mes", "occurrences", LINK_KEY
    )
