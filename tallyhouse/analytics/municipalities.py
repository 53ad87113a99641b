"""Municipality rankings and comparisons based on the monthly table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tallyhouse.analytics.exploration import MEASURE_COL
from tallyhouse.functions.numbers import percent, total
from tallyhouse.operators import ranking
from tallyhouse.operators.distribution import with_percentile_tiers
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import pin


def compute_concentration_curve(
    monthly: DataFrame, threshold_pct: float = 80
) -> DataFrame:
    """Return the Pareto curve; ``in_core`` flags municipalities needed to exceed the threshold."""
    curve = ranking.compute_pareto_curve(monthly, ["cvegeo"], MEASURE_COL)
    cutoff = ranking.compute_pareto_cutoff(curve, threshold_pct).first()["cutoff"]
    in_core = (col("position") <= cutoff).alias("in_core")
    return curve.select("position", "cvegeo", "total", "pct_acum", in_core)


def get_top_municipalities_per_state(monthly: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` municipalities per state and offence type, with their state share."""
    group_keys = ["clave_entidad", "tipo_delito"]
    totals = ranking.sum_by_group(monthly, [*group_keys, "cvegeo"], MEASURE_COL).filter(
        "total > 0"
    )
    top_municipalities = ranking.top_k_rows_per_group(
        totals, group_keys, [desc("total"), "cvegeo"], k
    )
    state_totals = totals.groupBy(*group_keys).agg(F.sum("total").alias("statewide"))
    return top_municipalities.join(state_totals, group_keys).select(
        *group_keys,
        "position",
        "cvegeo",
        "total",
        percent("total", "statewide").alias("state_pct")
    )


def assign_risk_tiers(monthly: DataFrame) -> DataFrame:
    """Assign each municipality a national percentile and tier (1 to 5) per offence type."""
    totals = ranking.sum_by_group(monthly, ["tipo_delito", "cvegeo"], MEASURE_COL)
    return with_percentile_tiers(totals, "total", ["tipo_delito"])


def sum_positive_counts(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum only positive counts by ``keys``, so negative sentinel values do not distort shares."""
    return ranking.sum_by_group(monthly.filter(col(MEASURE_COL) > 0), keys, MEASURE_COL)


def compute_location_quotients(monthly: DataFrame) -> DataFrame:
    """Compute the ratio of each offence type's share in a municipality to its national share."""
    totals = pin(sum_positive_counts(monthly, ["cvegeo", "tipo_delito"]))
    national_totals = totals.groupBy("tipo_delito").agg(
        F.sum("total").alias("nationwide")
    )
    grand_total = lit(totals.agg(total("total")).first()[0])
    local_pct = percent("total", F.sum("total").over(Window.partitionBy("cvegeo")))
    national_pct = percent("nationwide", grand_total)
    return (
        lookup_join(
            totals.withColumn("local_pct", local_pct), national_totals, ["tipo_delito"]
        )
        .select(
            "cvegeo",
            "tipo_delito",
            "total",
            "local_pct",
            national_pct.alias("national_pct"),
        )
        .withColumn("quotient", col("local_pct") / col("national_pct"))
    )
