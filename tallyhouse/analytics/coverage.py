"""National monthly index adjusted for municipalities being added, removed or not reporting.

For each offence type, a reported count is modelled as the municipality's level times the period's
index, and the two are estimated alternately (iterative proportional fitting). Municipalities that
report in the same periods affect the fit only through their combined total, so they are
pre-aggregated into one *cohort*. Each iteration is then one distributed aggregation over the
cohorts, and only the model (one value per type and period) is carried between iterations.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    from_json,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from tallyhouse.analytics.series import MUNICIPALITY_OFFENCE_KEYS, reported
from tallyhouse.functions.numbers import ratio_or_zero
from tallyhouse.functions.periods import month_index, month_from_index, year_from_index
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.months import pack_months, unpack_months
from tallyhouse.operators.reshape import stack
from tallyhouse.operators.running import with_running_totals
from tallyhouse.sources.scratch import pin

OFFENCE_TYPE_COL = "tipo_delito"

# Offence types are fitted in batches of roughly this many total periods to bound the model size.
PERIODS_PER_BATCH = 200_000

# The fit has converged once no index changes by more than this relative tolerance.
CONVERGENCE_TOLERANCE = 1e-13


def adjusted_index(silver: DataFrame, iterations: int = 20) -> DataFrame:
    """Return the total, reporting municipality count and index per offence type and period.

    Each type's index is normalized to a mean of 1, or is 0 throughout if it has no offences.
    """
    packed_years = pin(
        pack_months(
            reported(silver, *MUNICIPALITY_OFFENCE_KEYS),
            [*MUNICIPALITY_OFFENCE_KEYS, "anio"],
            {"n": ("sum", "cantidad")},
        )
    )
    # Each type's periods occupy a contiguous slice of its batch's model, starting at ``first``.
    offset_expr = "(upto - size(period))"
    cumulative_periods = with_running_totals(
        _collect_period_totals(packed_years),
        {"upto": size("period")},
        [OFFENCE_TYPE_COL],
    )
    batch_exprs = (
        f"{offset_expr} div {PERIODS_PER_BATCH} AS batch",
        f"int({offset_expr} % {PERIODS_PER_BATCH}) AS first",
    )
    period_totals = pin(cumulative_periods.selectExpr("*", *batch_exprs))
    positions_expr = (
        "transform(present, p -> int(first + array_position(period, p) - 1)) AS places"
    )
    cohorts_with_offsets = lookup_join(
        _build_cohorts(packed_years),
        period_totals.select(OFFENCE_TYPE_COL, "period", "batch", "first"),
        [OFFENCE_TYPE_COL],
    )
    cohorts = pin(cohorts_with_offsets.selectExpr("batch", "offences", positions_expr))

    def fit_batch(batch_id: int) -> DataFrame:
        batch_totals, batch_cohorts = (
            df.filter(col("batch") == batch_id) for df in (period_totals, cohorts)
        )
        model = _to_array_literal(_fit_index(batch_cohorts, batch_totals, iterations))
        return batch_totals.withColumn(
            "index", F.slice(model, col("first") + 1, size("period"))
        )

    batch_ids = [
        batch_id for (batch_id,) in period_totals.select("batch").distinct().collect()
    ]
    mean_index = _array_sum(col("index")) / size("index")
    exploded_periods = inline(arrays_zip("period", "total", "municipalities", "index"))
    return (
        stack(map(fit_batch, batch_ids or [0]))
        .withColumn("mean", mean_index)
        .select(OFFENCE_TYPE_COL, "mean", exploded_periods)
        .select(
            OFFENCE_TYPE_COL,
            year_from_index(col("period")).alias("anio"),
            month_from_index(col("period")).alias("mes"),
            "total",
            "municipalities",
            ratio_or_zero("index", "mean").alias("adjusted_index"),
        )
    )


def _build_cohorts(packed_years: DataFrame) -> DataFrame:
    """Sum municipalities' ``offences`` by type and set of reported periods (``present``)."""
    reported_periods = sort_array(collect_list(month_index())).alias("present")
    monthly_counts = unpack_months(
        packed_years.repartition(*MUNICIPALITY_OFFENCE_KEYS), ["n"]
    )
    municipality_totals = monthly_counts.groupBy(*MUNICIPALITY_OFFENCE_KEYS).agg(
        reported_periods, F.sum("n").alias("n")
    )
    return municipality_totals.groupBy(OFFENCE_TYPE_COL, "present").agg(
        F.sum("n").alias("offences")
    )


def _collect_period_totals(packed_years: DataFrame) -> DataFrame:
    """Collect ``period``, ``total`` and ``municipalities`` arrays per type, sorted by period."""
    monthly_counts = unpack_months(packed_years, ["n"])
    period_totals = monthly_counts.groupBy(
        OFFENCE_TYPE_COL, month_index().alias("period")
    ).agg(F.sum("n").alias("total"), count("*").alias("municipalities"))
    fields = period_totals.columns[1:]
    sorted_periods = sort_array(collect_list(struct(*fields)))
    return period_totals.groupBy(OFFENCE_TYPE_COL).agg(
        *(sorted_periods[name].alias(name) for name in fields)
    )


def _fit_index(
    cohorts: DataFrame, period_totals: DataFrame, iterations: int
) -> np.ndarray:
    """Estimate one batch's index vector by iterative proportional fitting."""
    totals_by_position = period_totals.selectExpr(
        "first", "posexplode(total)"
    ).selectExpr("first + pos", "col")
    totals = _to_dense_vector(totals_by_position)
    index = np.ones(len(totals))
    for _ in range(iterations):
        exposure = _array_sum(
            transform("places", lambda position: _to_array_literal(index)[position])
        )
        levels = cohorts.select(
            "places", ratio_or_zero("offences", exposure).alias("level")
        )
        exploded_levels = levels.select(explode("places").alias("place"), "level")
        level_sums = _to_dense_vector(exploded_levels.groupBy("place").sum("level"))
        previous_index = index
        index = np.divide(
            totals, level_sums, out=np.zeros(len(totals)), where=level_sums != 0
        )
        if np.allclose(index, previous_index, rtol=CONVERGENCE_TOLERANCE, atol=0):
            break
    return index


def _to_dense_vector(values_by_position: DataFrame) -> np.ndarray:
    positions, values = values_by_position.toArrow().columns
    return np.bincount(positions.to_numpy(), values.to_numpy())


def _to_array_literal(vector: np.ndarray) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(vector.tolist())), "array<double>")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
