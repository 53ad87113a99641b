"""Tests for merging and comparing synthetic releases."""

import pytest
from tallyhouse.history.revisions import find_changed_cells
from tallyhouse.schema import BRONZE_SCHEMA, SILVER_SCHEMA
from tests.samples import (
    bronze_row,
    layer,
    rows_of,
    silver_row,
)

JAN = "2026-01-01"
FEB = "2026-02-01"
MAR = "2026-03-01"

# Across the three releases, January's count is 4, 5, then 4; February's is missing from the
# second release; March's is added in the second release and removed in the third.
RELEASES = [
    silver_row(JAN, cantidad=4),
    silver_row(JAN, mes=2, cantidad=7),
    silver_row(FEB, cantidad=5, municipio="Villa Nueva"),
    silver_row(FEB, mes=3, cantidad=0, municipio="Villa Nueva"),
    silver_row(MAR, cantidad=1),
    silver_row(MAR, cantidad=3),
    silver_row(MAR, mes=2, cantidad=7),
]


def make_releases(*ingestion_dates):
    return layer(
        [row for row in RELEASES if row["_ingestion_date"] in ingestion_dates],
        SILVER_SCHEMA,
    )


def test_first_release_marks_all_cells_as_added():
    silver = make_releases(JAN)
    changes_df = find_changed_cells(silver.previous(), silver.latest())
    assert rows_of(changes_df, "change", "delta") == [("added", 4), ("added", 7)]
