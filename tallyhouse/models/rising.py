"""Predict which municipalities' offence counts will increase next year.

Two features predict an increase: a long-term upward trend, and a negative residual from that trend
in the latest year. A logistic regression is trained on every past pair of consecutive years.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    lead,
    lit,
    regr_sxx,
    regr_sxy,
    sqrt,
    struct,
    tanh,
    when,
)

from tallyhouse.analytics.series import reported
from tallyhouse.functions.periods import count_distinct_months
from tallyhouse.sources.scratch import pin

MUNICIPALITY_COL = "clave_municipio"
FEATURE_COLS = ("trend", "surprise")

# Ridge penalty on the trend slope, which shrinks the trends of short histories towards zero.
TREND_DAMPING = 5.0


def predict_increases(silver: DataFrame, year: int) -> DataFrame:
    """Predict the probability of a higher next-year level per municipality reporting in ``year``.

    ``level`` is the mean count per reported month. ``score`` is the probability, trained only on
    data up to ``year``; ``rose`` is the actual outcome, where the next year is known.
    """
    features_df = pin(_build_yearly_features(silver))
    train_df = features_df.filter((col("anio") < year) & col("rose").isNotNull())
    num_positives, num_examples = train_df.agg(count_if("rose"), count("*")).first()

    current_df = features_df.filter(col("anio") == year)
    if 0 < num_positives < num_examples:
        features = array_to_vector(array(*FEATURE_COLS)).alias("features")
        labelled_df = train_df.select(
            features, col("rose").cast("double").alias("label")
        )
        model = LogisticRegression(regParam=1 / num_examples).fit(labelled_df)
        # ``transform`` would send the model to the tasks together with its training summary and
        # session, and a session that has observed metrics cannot be serialized.
        terms = (
            col(name) * float(weight)
            for name, weight in zip(FEATURE_COLS, model.coefficients)
        )
        probability = 1 / (1 + exp(-(sum(terms) + model.intercept)))
        scored_df = current_df.withColumn("score", F.round(probability, 6))
    else:
        scored_df = current_df.withColumn(
            "score", lit((num_positives + 1) / (num_examples + 2))
        )
    return scored_df.select(MUNICIPALITY_COL, "level", "score", "rose")


def _build_yearly_features(silver: DataFrame) -> DataFrame:
    """Build point-in-time features and the next-year label ``rose`` per municipality and year."""
    yearly_df = (
        reported(silver, MUNICIPALITY_COL)
        .groupBy(MUNICIPALITY_COL, "anio")
        .agg(F.sum("cantidad").alias("total"), count_distinct_months().alias("months"))
        .selectExpr(
            "*", "total / months AS level", "ln(total / months + 0.5) AS height"
        )
    )
    window = Window.partitionBy(MUNICIPALITY_COL).orderBy("anio")
    regularized_sxx = regr_sxx("height", "anio").over(window) + TREND_DAMPING
    slope = regr_sxy("height", "anio").over(window) / regularized_sxx
    fitted = avg("height").over(window) + slope * (
        col("anio") - avg("anio").over(window)
    )
    # A relative change is more significant at higher counts; tanh bounds extreme values.
    volume_weight = 2 * sqrt(col("level") + 0.5)

    next_row = lead(struct("anio", "total", "months")).over(window)
    is_increase = next_row["total"] * col("months") > col("total") * next_row["months"]
    return yearly_df.select(
        MUNICIPALITY_COL,
        "anio",
        "level",
        tanh(slope * volume_weight).alias("trend"),
        tanh((col("height") - fitted) * volume_weight).alias("surprise"),
        when(next_row["anio"] == col("anio") + 1, is_increase).alias("rose"),
    )
