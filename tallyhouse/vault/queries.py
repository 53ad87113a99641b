"""Named queries for the vault. Each builds from the latest silver snapshot into a scratch lake."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.balance import rebalance_if_skewed
from tallyhouse.sources.lake import Lake, latest_silver, open_layers
from tallyhouse.vault import model, validation
from tallyhouse.vault.build import build_hub, build_link, build_satellite, load_vault
from tallyhouse.vault.mart import load_state_mart


def _build_and_write_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    silver = open_layers(spark, data_dir).silver
    table = build_fn(silver.latest())
    if not silver.dates():
        return table
    return Lake.scratch(spark).layer(name, table.schema).write(silver.resolve(), table)


def _build_and_write_hub(
    spark: SparkSession, data_dir: str, hub: model.Hub
) -> DataFrame:
    return _build_and_write_table(
        spark, data_dir, hub.name, partial(build_hub, hub=hub)
    )


def _run_vault_checks(
    spark: SparkSession, data_dir: str, name_pattern: str
) -> DataFrame:
    """Run matching checks on a lake's latest vault. An archive has none, so one is built first."""
    layers = open_layers(spark, data_dir)
    lake = layers if isinstance(layers, Lake) else Lake.scratch(spark)
    if lake is not layers:
        load_vault(layers.silver, lake)
    date = layers.silver.resolve(lake.vault.resolve())
    return validation.check_vault(
        lake.vault.read(date), layers.silver.read(date), matching=name_pattern
    )


def hub_entidad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the state hub."""
    return _build_and_write_hub(spark, data_dir, model.STATE_HUB)


def hub_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the municipality hub."""
    return _build_and_write_hub(spark, data_dir, model.MUNICIPALITY_HUB)


def hub_delito(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the offence class hub, whose key is case-insensitive."""
    return _build_and_write_hub(spark, data_dir, model.OFFENCE_HUB)


def hub_periodo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the monthly period hub."""
    return _build_and_write_hub(spark, data_dir, model.PERIOD_HUB)


def link_municipio_delito_periodo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the link between municipality, offence class and period."""
    return _build_and_write_table(spark, data_dir, model.LINK, build_link)


def sat_incidencia_mensual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the satellite of monthly counts."""
    return _build_and_write_table(
        spark,
        data_dir,
        model.SATELLITE,
        lambda silver: build_satellite(rebalance_if_skewed(silver)),
    )


def silver_to_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six vault tables and return their row counts and sizes."""
    return load_vault(open_layers(spark, data_dir).silver, Lake.scratch(spark))


def validate_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault and run its 26 assertions on the stored tables."""
    silver = open_layers(spark, data_dir).silver
    lake = Lake.scratch(spark)
    load_vault(silver, lake)
    return validation.gate_vault(silver, lake, strict=False)


def vault_to_state_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault and build the mart of totals by state, offence type and month."""
    lake = Lake.scratch(spark)
    load_vault(open_layers(spark, data_dir).silver, lake)
    return load_state_mart(lake)


def vault_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hub keys referenced by the latest link but missing from the previous release."""
    silver = open_layers(spark, data_dir).silver
    return validation.find_missing_hub_keys(silver.latest(), silver.previous())


def hub_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hash keys that map to more than one set of attribute values."""
    return validation.find_conflicting_hub_keys(latest_silver(spark, data_dir))


def vault_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored vault has all six tables and the expected row counts."""
    return _run_vault_checks(spark, data_dir, "_(exists|rows)$")


def vault_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored vault for null keys and hashdiffs."""
    return _run_vault_checks(spark, data_dir, "_null_")


def vault_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored vault for duplicate keys."""
    return _run_vault_checks(spark, data_dir, "_duplicate_keys$")


def vault_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored vault for orphaned foreign keys."""
    return _run_vault_checks(spark, data_dir, "_orphans$")


def vault_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored satellite's total matches the silver total."""
    return _run_vault_checks(spark, data_dir, "_total$")
