"""Commercial risk scores per municipality for insurance, site selection and freight.

Each use case weights the year's offences by relevance. That exposure is projected one year ahead
using the municipality's recent growth in the silver table, then ranked nationally. Like expected
losses, scores reflect offence volumes; see ``analytics.rates`` for per-capita rates.
``backtest`` measures how well a past year's scores predicted the following year.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tallyhouse.analytics.exploration import MEASURE_COL
from tallyhouse.analytics.series import reported
from tallyhouse.functions.periods import count_distinct_months
from tallyhouse.functions.text import clean_text, snake_case
from tallyhouse.operators.distribution import with_percentile_tiers
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import filter_not_null
from tallyhouse.schema import ANALYSIS_YEAR
from tallyhouse.sources.scratch import pin

Weights = Mapping[str, Mapping[str, float]]

# Weights per use case, keyed by a regex on the offence's snake_case type and subtype. The highest
# matching weight applies. These are starting points to be tuned against real losses.
OFFENCE_WEIGHTS: Weights = {
    "insurance": {
        "robo": 1.0,
        "dano|vandalismo|merma": 0.8,
        "fraude|estafa": 0.6,
        "homicidio|lesiones|agresion": 0.5,
    },
    "site": {
        "robo.*(negocio|comercio)|extorsion|chantaje": 1.0,
        "homicidio": 0.8,
        "dano|vandalismo|despojo|ocupacion": 0.5,
        "robo|narcomenudeo|venta_clandestina": 0.3,
    },
    "freight": {
        "robo.*(transportista|carga)": 1.0,
        "bloqueo|secuestro|retencion": 0.7,
        "vehiculo|combustible": 0.4,
        "robo|homicidio": 0.1,
    },
}

# Growth is smoothed by adding this pseudocount to both monthly means, then clamped to these bounds.
GROWTH_PRIOR = 5
GROWTH_BOUNDS = (0.5, 2.0)


def score_commercial_risk(
    monthly: DataFrame,
    silver: DataFrame,
    year: int = ANALYSIS_YEAR,
    weights: Weights = OFFENCE_WEIGHTS,
) -> DataFrame:
    """Score each municipality present in the monthly table in ``year``, ignoring later years.

    Each ``USE_score`` is the percentage of municipalities with lower projected exposure.
    ``risk_score`` ranks their sum in the same way, and ``tier`` is its quintile (5 is riskiest).
    ``confidence`` reflects reporting completeness in that year and the previous one. Missing reports
    look like low crime in the monthly table, so a low score with low confidence is unreliable.
    """
    monthly = filter_not_null(monthly.filter(col("anio") == year), "cvegeo")
    municipalities_df = pin(
        _compute_exposures(monthly, weights)
        .join(_get_canonical_names(monthly), "cvegeo", "left")
        .join(_compute_yoy_growth(silver, year), "cvegeo", "left")
        .fillna({"growth": 1.0, "months_reported": 0})
    )
    projected_cols = [
        F.round(col(use_case) * col("growth"), 6).alias(use_case)
        for use_case in weights
    ]
    ranked_df = with_percentile_tiers(
        municipalities_df.unpivot("cvegeo", projected_cols, "use", "value"),
        "value",
        ["use"],
    )
    scores_df = ranked_df.groupBy("cvegeo").agg(
        *(
            F.max(when(col("use") == use_case, col("percentile"))).alias(
                f"{use_case}_score"
            )
            for use_case in weights
        ),
        F.round(F.sum("percentile"), 9).alias("combined"),
    )
    months = col("months_reported")
    confidence = (
        when(months >= 22, "high").when(months >= 12, "medium").otherwise("low")
    )
    return municipalities_df.join(
        with_percentile_tiers(scores_df, "combined"), "cvegeo"
    ).select(
        "cvegeo",
        "municipio",
        "entidad",
        "offences",
        "growth",
        *(f"{use_case}_score" for use_case in weights),
        col("percentile").alias("risk_score"),
        "tier",
        "months_reported",
        confidence.alias("confidence"),
    )


def backtest(
    silver: DataFrame, year: int, weights: Weights = OFFENCE_WEIGHTS
) -> DataFrame:
    """Score ``year`` from the silver table only and evaluate each use case on the following year.

    ``score_correlation`` is the score's rank correlation with the next year's weighted offences.
    ``volume_correlation`` is the baseline, which ranks by total offences in ``year``.
    """
    counts_df = reported(silver, "clave_municipio_str")
    counts_df = counts_df.withColumnsRenamed(
        {"clave_municipio_str": "cvegeo", "cantidad": MEASURE_COL}
    )
    outcomes_df = _compute_exposures(
        counts_df.filter(col("anio") == year + 1), weights
    ).drop("offences")
    metrics = {
        "score": "{}_score",
        "volume": "double(offences)",
        "outcome": "round({}, 6)",
    }
    stack_rows = [
        f"'{use_case}', '{metric}', {metrics[metric].format(use_case)}"
        for use_case in weights
        for metric in metrics
    ]
    joined_df = score_commercial_risk(counts_df, silver, year, weights).join(
        outcomes_df, "cvegeo"
    )
    stack_expr = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (use, kind, value)"
    )
    long_df = joined_df.selectExpr("cvegeo", stack_expr)
    ranked_df = with_percentile_tiers(long_df, "value", ["use", "kind"])
    pivoted_df = (
        ranked_df.groupBy("use", "cvegeo")
        .pivot("kind", list(metrics))
        .max("percentile")
    )

    def correlate_with_outcome(metric: str) -> Column:
        stddev_product = stddev_pop(metric) * stddev_pop("outcome")
        return try_divide(covar_pop(metric, "outcome"), stddev_product).alias(
            f"{metric}_correlation"
        )

    return pivoted_df.groupBy("use").agg(
        count("*").alias("municipalities"),
        correlate_with_outcome("score"),
        correlate_with_outcome("volume"),
    )


def _compute_exposures(monthly: DataFrame, weights: Weights) -> DataFrame:
    def build_weight_expr(patterns: Mapping[str, float]) -> Column:
        matches = (
            when(col("words").rlike(pattern), weight)
            for pattern, weight in patterns.items()
        )
        return greatest(lit(0.0), *matches)

    counts_df = monthly.select(
        "cvegeo",
        concat_ws(" ", "tipo_delito", "subtipo_delito").alias("offence"),
        greatest(MEASURE_COL, lit(0)).alias("n"),
    )
    offence_weights_df = (
        counts_df.select("offence")
        .distinct()
        .withColumn("words", snake_case("offence"))
        .select(
            "offence",
            *(
                build_weight_expr(patterns).alias(use_case)
                for use_case, patterns in weights.items()
            ),
        )
    )
    weighted_sums = (
        F.sum(col("n") * col(use_case)).alias(use_case) for use_case in weights
    )
    by_municipality = lookup_join(counts_df, offence_weights_df, ["offence"]).groupBy(
        "cvegeo"
    )
    return by_municipality.agg(F.sum("n").alias("offences"), *weighted_sums)


def _get_canonical_names(monthly: DataFrame) -> DataFrame:
    """Return the most frequent pair of municipality and state names for each code, cleaned."""
    name_cols = ["municipio", "entidad"]
    name_counts_df = (
        filter_not_null(monthly, *name_cols).groupBy("cvegeo", *name_cols).count()
    )
    most_frequent = F.min(struct(-col("count"), *name_cols))
    return name_counts_df.groupBy("cvegeo").agg(
        *(clean_text(most_frequent[c]).alias(c) for c in name_cols)
    )


def _compute_yoy_growth(silver: DataFrame, end_year: int) -> DataFrame:
    """Compute the year-over-year ``growth`` of the mean monthly count for ``end_year``."""
    yearly_df = (
        reported(silver, "clave_municipio_str")
        .filter(col("anio").between(end_year - 1, end_year))
        .groupBy(col("clave_municipio_str").alias("cvegeo"), "anio")
        .agg(F.sum("cantidad").alias("total"), count_distinct_months().alias("months"))
    )
    level = col("total") / col("months") + GROWTH_PRIOR
    current, previous = (
        F.max(when(col("anio") == year, level)) for year in (end_year, end_year - 1)
    )
    min_growth, max_growth = map(lit, GROWTH_BOUNDS)
    growth = least(
        greatest(coalesce(current / previous, lit(1.0)), min_growth), max_growth
    )
    return yearly_df.groupBy("cvegeo").agg(
        growth.alias("growth"), F.sum("months").alias("months_reported")
    )
