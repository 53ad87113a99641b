"""Tests for building and validating the Data Vault, using synthetic data corruption."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, upper

from tallyhouse.errors import QualityGateFailed, SnapshotNotFound
from tallyhouse.schema import SILVER_SCHEMA, Expectations
from tallyhouse.sources.lake import Lake
from tallyhouse.vault import queries
from tallyhouse.vault.build import build_satellite, build_vault, load_vault
from tallyhouse.vault.mart import state_mart
from tallyhouse.vault.model import HUBS, LINK, LINK_KEY, SATELLITE
from tallyhouse.vault.validation import check_vault, gate_vault
from tests.samples import (
    INGESTION_DATE,
    make_df,
    layer,
    get_physical_plan,
    rows_of,
    silver_row,
)

ROWS = [silver_row(), silver_row(mes=2), silver_row(tipo_delito="Fraude")]
SMALL_EXPECTATIONS = Expectations(states=1, periods=2)


@pytest.fixture(scope="module")
def sound_vault(spark):
    return Lake.scratch(spark).vault.write(
        INGESTION_DATE, build_vault(make_df(ROWS, SILVER_SCHEMA))
    )


def get_failed_checks(vault, silver_rows=ROWS):
    """Validate the vault and map each failed check's position to its observed value."""
    results = check_vault(
        vault, make_df(silver_rows, SILVER_SCHEMA), SMALL_EXPECTATIONS
    ).collect()
    assert [result.position for result in results] == list(range(1, 27))
    return {
        result.position: result.observed
        for result in results
        if result.status == "FAIL"
    }


def test_hash_keys_match_digests_of_documented_inputs():
    vault = build_vault(make_df([silver_row()], SILVER_SCHEMA))
    hash_columns = [
        *((hub.name, hub.hashkey) for hub in HUBS),
        (LINK, LINK_KEY),
        (SATELLITE, "hashdiff"),
    ]
    assert [vault[table].first()[column] for table, column in hash_columns] == [
        "c57aabe2af560ee27a650415a867f599a0bbe7fa5104080c31ca1c2ec6460a82",
        "f3e44f120467e50eab38bc62233d8f1e9a7f49edbe84f24005acd4dfb212fef3",
        "d38872b09b176ae481b50b7ecc752d62fb129fbee7e44afeccd3779cc4860915",
        "d679f3a6f6d9b28600a1caba5a38ada8ddf9f233e87f3da8218c98153f2dd608",
        "2d1e1c17ccf3e8261c0bce4e5ed89bf05da4986b9f0b2915a557297660f2498a",
        "9882a431cd1562543a56f8ade3ec9b374ec3a9c32f553a49cecdc3db44ddee47",
    ]


@pytest.mark.parametrize(
    "extra, failing",
    [
        (silver_row(modalidad="Otra", municipio="Villa Nueva"), {18: 1}),
        (silver_row(tipo_delito="ROBO"), {9: 3, 19: 1}),
        (silver_row(modalidad=None), {13: 1, 15: 1, 23: 1, 25: 1}),
        (
            silver_row(mes=3, cantidad=None, entidad="NORTE"),
            {7: 2, 8: 3, 16: 1, 17: 1, 18: 1},
        ),
    ],
)
def test_invalid_silver_rows_fail_vault_checks(extra, failing):
    assert (
        get_failed_checks(
            build_vault(make_df([*ROWS, extra], SILVER_SCHEMA)), [*ROWS, extra]
        )
        == failing
    )


def test_valid_vault_passes_all_checks(sound_vault):
    assert get_failed_checks(sound_vault) == {}


def test_missing_hub_row_orphans_its_link_rows(sound_vault):
    hub_df = sound_vault["hub_delito"].filter("tipo_delito != 'Robo'")
    assert get_failed_checks(sound_vault | {"hub_delito": hub_df}) == {23: 2}


def test_modified_counts_fail_total_reconciliation(sound_vault):
    satellite_df = sound_vault[SATELLITE].withColumn("cantidad", lit(2))
    assert get_failed_checks(sound_vault | {SATELLITE: satellite_df}) == {26: 6}


def test_missing_table_fails_validation_and_is_treated_as_empty(sound_vault):
    vault_without_link = {name: df for name, df in sound_vault.items() if name != LINK}
    assert get_failed_checks(vault_without_link) == {5: 0, 9: 0, 25: 3}


def test_load_writes_sorted_hubs_and_satellite_date_as_string(lake):
    rows = [silver_row(clave_municipio=code) for code in (30, None, 4, 100)]
    inventory_df = load_vault(layer(rows, SILVER_SCHEMA), lake)
    assert inventory_df.filter("size_mb > 0").count() == 6

    files = sorted(
        Path(lake.vault.location(INGESTION_DATE), "hub_municipio").glob("*.parquet")
    )
    hub_table = pq.read_table(files, partitioning=None)
    assert hub_table["clave_municipio"].to_pylist() == [4, 30, 100, None]
    assert (
        rows_of(lake.vault.read(INGESTION_DATE)[SATELLITE], "ingestion_date")
        == [(INGESTION_DATE,)] * 4
    )


def test_gate_rejects_incomplete_vault_and_reports_first_failed_check(lake, interrupt):
    silver_layer = layer(ROWS, SILVER_SCHEMA)
    with interrupt(SATELLITE):
        load_vault(silver_layer, lake)
    with pytest.raises(SnapshotNotFound):
        gate_vault(silver_layer, lake)
    load_vault(silver_layer, lake)
    with pytest.raises(QualityGateFailed, match="check 8, hub_periodo_rows"):
        gate_vault(silver_layer, lake, expected=Expectations(states=1))


@pytest.mark.parametrize(
    "query, table, damage, check",
    [
        (queries.vault_row_counts, "hub_delito", None, "hub_delito_exists"),
        (
            queries.vault_referential_integrity,
            "hub_periodo",
            lambda hub_df: hub_df.filter("mes = 1"),
            "hub_periodo_orphans",
        ),
        (
            queries.vault_total_reconciliation,
            SATELLITE,
            lambda satellite_df: satellite_df.replace(1, 2),
            f"{SATELLITE}_total",
        ),
    ],
)
def test_named_checks_detect_corruption_in_stored_vault(
    spark, lake, sound_vault, query, table, damage, check
):
    lake.silver.write(INGESTION_DATE, make_df(ROWS, SILVER_SCHEMA))
    corrupted_vault = {name: df for name, df in sound_vault.items() if name != table}
    if damage:
        corrupted_vault[table] = damage(sound_vault[table])
    for vault, expected_status in [(sound_vault, "PASS"), (corrupted_vault, "FAIL")]:
        lake.vault.write(INGESTION_DATE, vault)
        assert (
            dict(rows_of(query(spark, lake.root), "check_name", "status"))[check]
            == expected_status
        )


def test_orphan_check_is_case_sensitive(sound_vault):
    uppercase_keys_df = sound_vault[SATELLITE].withColumn(LINK_KEY, upper(LINK_KEY))
    assert get_failed_checks(sound_vault | {SATELLITE: uppercase_keys_df}) == {25: 3}


def test_satellite_is_independent_of_common_key_limit(limit):
    limit("vault.recurring.COMMON_KEYS", 1)
    edge_case_rows = [
        silver_row(anio=1900, cantidad=10**9),
        silver_row(code=2, modalidad=None, cantidad=None),
    ]
    silver_df = make_df([*ROWS, *edge_case_rows], SILVER_SCHEMA)
    assert rows_of(build_vault(silver_df)[SATELLITE]) == rows_of(
        build_satellite(silver_df)
    )


def test_mart_join_uses_binary_keys_and_stays_case_sensitive(sound_vault):
    satellite_df = sound_vault[SATELLITE]
    with_orphans_df = satellite_df.union(
        satellite_df.withColumn(LINK_KEY, upper(LINK_KEY))
    )
    mart_df = state_mart(sound_vault | {SATELLITE: with_orphans_df})
    assert rows_of(mart_df, "satellite_rows", "total") == [(1, 1)] * 3
    assert get_physical_plan(state_mart(sound_vault)).count("unhex(") == 2
