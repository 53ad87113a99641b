"""Tests for key counting in the vault quality gate, using synthetic data."""

import re

from tallyhouse.schema import SILVER_SCHEMA, Expectations
from tallyhouse.vault.build import build_vault
from tallyhouse.vault.model import LINK_KEY, OFFENCE_HUB
from tallyhouse.vault.validation import check_vault
from tests.samples import (
    INGESTION_DATE,
    make_df,
    full_year_rows,
    get_physical_plan,
    rows_of,
)


def test_repeated_hub_keys_and_link_keys_are_counted_in_separate_scans(lake):
    silver_df = make_df(full_year_rows(2), SILVER_SCHEMA)
    vault = lake.vault.write(INGESTION_DATE, build_vault(silver_df))
    results_df = check_vault(vault, silver_df, Expectations(states=1, periods=12))
    assert rows_of(results_df, "status") == [("PASS",)] * 26
    scans = re.findall(r"FileScan parquet \[([^\]]*)", get_physical_plan(results_df))
    assert scans and not any(
        LINK_KEY in scan and OFFENCE_HUB.hashkey in scan for scan in scans
    )
