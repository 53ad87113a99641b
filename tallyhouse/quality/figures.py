"""Statistics used by the data quality checks, computed in as few scans as possible.

All simple aggregates on a table share one scan, and all its distinct counts share another.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.profile import count_distinct_values, duplicate_keys
from tallyhouse.operators.reshape import missing_columns, outer_join_all
from tallyhouse.schema import MONTHS

# Key of the table being validated in the `tables` mapping, which may also hold reference tables.
TABLE_UNDER_TEST = "subject"


@dataclass(frozen=True)
class Statistic:
    """A named statistic over a table's columns; ``if_empty`` is its SQL default for empty input."""

    name: str
    columns: tuple[str, ...] = ()
    table: str = TABLE_UNDER_TEST
    if_empty: str = "0"

    def is_measurable(self, tables: Mapping[str, DataFrame]) -> bool:
        return not missing_columns(tables[self.table], self.columns)


@dataclass(frozen=True, kw_only=True)
class Aggregate(Statistic):
    """A statistic defined by a SQL aggregate expression."""

    sql: str


class DistinctCount(Statistic):
    """The number of distinct values in a column, counting null as a value."""


class DuplicateKeyCount(Statistic):
    """The number of distinct keys that occur more than once, using ``columns`` as the key."""


def count_where(name: str, column: str, condition: str) -> Aggregate:
    """Build a count of the rows whose ``column`` meets a SQL condition such as ``< 0``."""
    return Aggregate(name, (column,), sql=f"count_if({quoted(column)} {condition})")


def nulls(column: str) -> Aggregate:
    return count_where(f"nulls_{column}", column, "IS NULL")


def column_min(column: str) -> Aggregate:
    return Aggregate(
        f"min_{column}", (column,), if_empty="NULL", sql=f"min({quoted(column)})"
    )


def greatest(column: str) -> Aggregate:
    return Aggregate(
        f"max_{column}", (column,), if_empty="NULL", sql=f"max({quoted(column)})"
    )


def _aggregate_month_columns(name: str, sql_template: str) -> Aggregate:
    return Aggregate(
        name, MONTHS, "bronze", sql=" + ".join(map(sql_template.format, MONTHS))
    )


SILVER_ROWS = Aggregate("silver_rows", sql="count(*)")
SILVER_TOTAL = Aggregate("silver_total", ("cantidad",), sql="sum(cantidad)")
BRONZE_ROWS = Aggregate("bronze_rows", table="bronze", sql="count(*)")
BRONZE_TOTAL = _aggregate_month_columns("bronze_total_raw", "coalesce(sum({}), 0)")
NEGATIVE_CELLS = _aggregate_month_columns("negative_sentinel_rows", "count_if({} < 0)")
QUARANTINED_ROWS = Aggregate("quarantined_rows", table="quarantine", sql="count(*)")
QUARANTINED_TOTAL = Aggregate(
    "quarantined_total", ("cantidad",), "quarantine", sql="sum(cantidad)"
)

CATALOG_CARDINALITIES = (
    DistinctCount("entities", ("clave_entidad",)),
    DistinctCount("municipalities", ("clave_municipio",)),
    DistinctCount("crime_types", ("tipo_delito",)),
    DistinctCount("legal_goods", ("bien_juridico",)),
    DistinctCount("subcrime_types", ("subtipo_delito",)),
    DistinctCount("modalities", ("modalidad",)),
)

# Reconciliation SQL over the statistics above: every bronze cell ends up in silver or quarantine.
EXPECTED_SILVER_ROWS = f"{len(MONTHS)} * bronze_rows - quarantined_rows"
EXPECTED_SILVER_TOTAL = "bronze_total_raw - quarantined_total"
TOTAL_DIFFERENCE = f"silver_total - ({EXPECTED_SILVER_TOTAL})"


def measure(
    tables: Mapping[str, DataFrame],
    stats: Iterable[Statistic],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute one column per statistic, with one row per group or exactly one row if ungrouped.

    A statistic is null if its table is missing a required column.
    """
    stats = list(dict.fromkeys(stats))
    measurable = [stat for stat in stats if stat.is_measurable(tables)]
    agg_dfs = [
        agg_df
        for name, df in tables.items()
        for agg_df in _build_aggregations(
            df, [s for s in measurable if s.table == name], group_by
        )
    ]
    stats_df = outer_join_all(
        agg_dfs or [next(iter(tables.values())).groupBy(*group_by).count()], group_by
    )

    def build_select_expr(stat: Statistic) -> str:
        name = quoted(stat.name)
        value_sql = (
            f"coalesce({name}, {stat.if_empty})"
            if stat in measurable
            else "bigint(NULL)"
        )
        return f"{value_sql} AS {name}"

    return stats_df.selectExpr(*group_by, *map(build_select_expr, stats))


def _build_aggregations(
    df: DataFrame, stats: list[Statistic], group_by: Sequence[str]
) -> Iterable[DataFrame]:
    if agg_exprs := [
        f"{s.sql} AS {quoted(s.name)}" for s in stats if isinstance(s, Aggregate)
    ]:
        yield df.groupBy(*group_by).agg(*map(expr, agg_exprs))
    if distinct_columns := {
        s.name: s.columns[0] for s in stats if isinstance(s, DistinctCount)
    }:
        yield count_distinct_values(df, distinct_columns, group_by, count_null=True)
    for stat in stats:
        if isinstance(stat, DuplicateKeyCount):
            duplicates_df = duplicate_keys(df, [*group_by, *stat.columns])
            yield duplicates_df.groupBy(*group_by).agg(count("*").alias(stat.name))
