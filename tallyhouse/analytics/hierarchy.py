"""Yearly totals at every level of the offence hierarchy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_distinct,
    grouping_id,
    lit,
    when,
)

from tallyhouse.analytics.series import reported
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schema import OFFENCE_LEVELS
from tallyhouse.sources.scratch import pin


def compute_hierarchy_totals(silver: DataFrame) -> DataFrame:
    """Return each node's yearly total, affected municipality count and percentage of its parent.

    ``depth`` is the number of offence levels grouped by; 0 is the grand total for the year.
    """
    leaf_totals = (
        reported(silver, *OFFENCE_LEVELS)
        .groupBy("anio", *OFFENCE_LEVELS, "clave_municipio")
        .agg(F.sum("cantidad").alias("cantidad"))
    )
    grouping_sets = [
        ["anio", *OFFENCE_LEVELS[:depth]] for depth in range(len(OFFENCE_LEVELS) + 1)
    ]
    affected_municipality = when(col("cantidad") > 0, col("clave_municipio"))
    nodes = pin(
        leaf_totals.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
            (len(OFFENCE_LEVELS) - bit_count(grouping_id())).alias("depth"),
            F.sum("cantidad").alias("total"),
            count_distinct(affected_municipality).alias("municipalities"),
        )
    )

    def build_path(depth: Column) -> Column:
        return when(depth >= 0, F.slice(array(*OFFENCE_LEVELS), lit(1), depth)).alias(
            "path"
        )

    depth = col("depth")
    parents = nodes.filter(depth < len(OFFENCE_LEVELS)).select(
        "anio", build_path(depth), col("total").alias("parent_total")
    )
    return lookup_join(
        nodes.select("*", build_path(depth - 1)), parents, ["anio", "path"], "left"
    ).select(
        "anio",
        "depth",
        *OFFENCE_LEVELS,
        "total",
        "municipalities",
        percent("total", "parent_total").alias("parent_pct"),
    )
