"""Named queries that run individual operators, for inspecting one step or metric in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.functions.numbers import total
from tallyhouse.operators import distribution, joins, profile, ranking, reshape
from tallyhouse.schema import (
    GRAIN,
    WIDE_TO_LONG_NAMES,
    MONTHS,
    SNAPSHOT_DATE,
    WIDE_SCHEMA,
    YEAR_GRAIN,
)
from tallyhouse.sources.lake import latest_silver, read_monthly_table, open_layers


def _read_latest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_layers(spark, data_dir).bronze.latest()


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest bronze snapshot's key and month columns, renamed to match silver."""
    bronze_df = _read_latest_bronze(spark, data_dir)
    return reshape.conform_columns(
        bronze_df, WIDE_TO_LONG_NAMES, [*YEAR_GRAIN, *MONTHS]
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the year from ``conform_columns`` to its silver type, failing on overflow."""
    return reshape.cast_columns(conform_columns(spark, data_dir), {"anio": "int"})


def unpivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the latest bronze snapshot's month columns as published, including nulls."""
    return reshape.unpivot_months(conform_columns(spark, data_dir), "cantidad")


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the latest bronze snapshot's month columns, replacing null counts with 0."""
    return reshape.fill_null_counts(unpivot_months(spark, data_dir), "cantidad")


def split_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by year how the latest bronze snapshot will split into silver and quarantine."""
    splits = reshape.split_invalid(unpivot_months(spark, data_dir), "cantidad")
    tagged_df = reshape.stack(
        split_df.withColumn("layer", lit(layer))
        for layer, split_df in zip(("silver", "quarantine"), splits)
    )
    return tagged_df.groupBy("layer", "anio").agg(
        count("*").alias("cells"), total("cantidad").alias("total")
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest silver rows for each municipality code absent from the previous release."""
    silver = open_layers(spark, data_dir).silver
    return joins.find_orphan_keys(
        silver.latest(), silver.previous(), ["clave_municipio"]
    )


def keep_top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the monthly rows of the five most frequent offence types."""
    return ranking.filter_top_groups(
        read_monthly_table(spark, data_dir), ["tipo_delito"], "incidencia", 5
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quarantined rows, sorted by grain columns and snapshot date."""
    quarantine_df = open_layers(spark, data_dir).quarantine.read_all()
    return ranking.sort_rows(quarantine_df, [*GRAIN, SNAPSHOT_DATE])


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the latest bronze snapshot in sort order."""
    return ranking.preview(_read_latest_bronze(spark, data_dir), WIDE_SCHEMA.names, 5)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each column in the latest bronze snapshot."""
    return profile.profile_table(_read_latest_bronze(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the latest silver snapshot."""
    return profile.null_counts(latest_silver(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct location codes and names per silver snapshot to detect misspellings."""
    columns = {
        "state_codes": "clave_entidad",
        "state_names": "entidad",
        "municipality_codes": "clave_municipio",
        "municipality_names": "municipio",
    }
    silver_df = open_layers(spark, data_dir).silver.read_all()
    return profile.count_distinct_values(silver_df, columns, [SNAPSHOT_DATE])


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the full-row duplicates in the latest bronze snapshot."""
    return profile.duplicate_rows(_read_latest_bronze(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in the latest bronze snapshot."""
    return profile.duplicate_keys(conform_columns(spark, data_dir), YEAR_GRAIN)


def zero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of zero counts in the latest silver snapshot."""
    return profile.compute_zero_share(latest_silver(spark, data_dir), "cantidad")


def months_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct month numbers in the latest silver snapshot."""
    return profile.months_covered(latest_silver(spark, data_dir))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for year, month and count in the latest silver snapshot."""
    columns = {name: name for name in ("anio", "mes", "cantidad")}
    return distribution.describe(latest_silver(spark, data_dir), columns)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the latest silver snapshot's positive counts into 100 equal-width bins."""
    return distribution.histogram(
        latest_silver(spark, data_dir).filter("cantidad > 0"), "cantidad"
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the latest silver snapshot's positive counts."""
    return distribution.box_stats(
        latest_silver(spark, data_dir).filter("cantidad > 0"), "cantidad"
    )
