"""Named queries that build lookup tables by applying each column function to the data's values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode

from tallyhouse.functions import periods, text
from tallyhouse.schema import (
    MUNICIPALITY_CODE_WIDTH,
    STATE_CODE_WIDTH,
    TEXT,
    WIDE_SCHEMA,
)
from tallyhouse.sources.delimited import parse_headers
from tallyhouse.sources.lake import latest_silver, read_monthly_table, open_layers
from tallyhouse.vault import model
from tallyhouse.vault.years import get_link_key_variants


def _count_values(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("occurrences"))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct header in the raw files to its normalized column name."""
    raw = open_layers(spark, data_dir).raw
    file_headers = parse_headers(raw.passages(raw.read_all()))
    spellings = _count_values(
        file_headers.select(explode("header").alias("header")), "header"
    )
    return spellings.withColumn("column_name", text.snake_case("header"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct value in the latest bronze snapshot's text columns to its cleaned form."""
    columns = [field.name for field in WIDE_SCHEMA if field.dataType == TEXT]
    bronze = open_layers(spark, data_dir).bronze.latest()
    spellings = bronze.unpivot([], columns, "column_name", "spelling")
    return _count_values(spellings, *spellings.columns).withColumn(
        "cleaned", text.clean_text("spelling")
    )


def pad_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map bronze's state and municipality codes to their zero-padded forms."""
    codes = _count_values(
        open_layers(spark, data_dir).bronze.read_all(), "clave_ent", "cve_municipio"
    )
    return codes.withColumns(
        {
            "clave_entidad_str": text.pad_code("clave_ent", STATE_CODE_WIDTH),
            "clave_municipio_str": text.pad_code(
                "cve_municipio", MUNICIPALITY_CODE_WIDTH
            ),
        }
    )


def place_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each (municipality, state) pair in the monthly table to its chart label."""
    places = _count_values(read_monthly_table(spark, data_dir), "municipio", "entidad")
    return places.withColumn("label", text.place_label("municipio", "entidad"))


def month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the monthly table's month names to their numbers."""
    names = _count_values(read_monthly_table(spark, data_dir), "mes_nombre")
    return names.withColumn("mes", periods.month_number("mes_nombre"))


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the latest silver snapshot's month numbers to labels; invalid months map to null."""
    months = _count_values(latest_silver(spark, data_dir), "mes")
    return months.withColumn("mes_label", periods.month_label("mes"))


def period_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored ``anio_mes`` with the value derived from its year and month."""
    stored = _count_values(latest_silver(spark, data_dir), "anio", "mes", "anio_mes")
    return stored.withColumn("derived", periods.period_key("anio", "mes"))


def period_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored ``fecha_periodo`` with the value derived from its year and month."""
    stored = _count_values(
        latest_silver(spark, data_dir), "anio", "mes", "fecha_periodo"
    )
    return stored.withColumn("derived", periods.period_date("anio", "mes"))


def hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map municipality codes to their hash keys."""
    hub = model.MUNICIPALITY_HUB
    return _count_values(latest_silver(spark, data_dir), *hub.key_columns).select(
        "*", hub.hash()
    )


def hash_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of an offence class to its hash key."""
    hub = model.OFFENCE_HUB
    return _count_values(latest_silver(spark, data_dir), *hub.key_columns).select(
        "*", hub.hash()
    )


def hash_link_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map business keys to link keys, for tracing a satellite row back to its source cell."""
    return get_link_key_variants(latest_silver(spark, data_dir))


def hashdiff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map counts to their hashdiffs."""
    return _count_values(latest_silver(spark, data_dir), "cantidad").select(
        "*", model.count_hashdiff()
    )
