"""Named query entry points for the models."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.forecast import forecast_year
from tallyhouse.models.rising import predict_increases
from tallyhouse.models.risk import backtest, score_commercial_risk
from tallyhouse.models.segments import find_peer_groups, cluster_risk_profiles
from tallyhouse.schema import ANALYSIS_YEAR
from tallyhouse.sources.lake import latest_silver, read_monthly_table


def similar_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five peers for each municipality with a similar distribution of offence types."""
    return find_peer_groups(read_monthly_table(spark, data_dir))


def cluster_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into six risk profiles by the legal interests affected."""
    return cluster_risk_profiles(read_monthly_table(spark, data_dir))


def forecast_municipal_counts(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Forecast a year's monthly counts per municipality and offence type from earlier years."""
    return forecast_year(latest_silver(spark, data_dir), year)


def predict_rising_municipalities(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Estimate the probability that each municipality's offences increase the following year."""
    scored_df = predict_increases(latest_silver(spark, data_dir), year)
    return scored_df.withColumnRenamed("level", f"level_{year}")


def commercial_risk_score(
    spark: SparkSession, data_dir: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Score each municipality for insurance, site selection and freight."""
    return score_commercial_risk(
        read_monthly_table(spark, data_dir), latest_silver(spark, data_dir), year
    )


def commercial_risk_backtest(
    spark: SparkSession, data_dir: str, year: int = ANALYSIS_YEAR - 1
) -> DataFrame:
    """Backtest a past year's risk scores on the next year, with offence volume as the baseline."""
    return backtest(latest_silver(spark, data_dir), year)
