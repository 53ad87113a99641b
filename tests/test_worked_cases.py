"""Test queries on small synthetic datasets against hand-calculated results."""

import pytest

from tallyhouse.catalog import get_named_queries
from tallyhouse.schema import MONTHS
from tests.awkward import write_archive
from tests.samples import (
    INGESTION_DATE,
    bronze_row,
    monthly_row,
    rows_of,
    silver_row,
    silver_series,
)

NOV = "2025-11-01"
DEC = "2025-12-31"
FEB = "2026-02-01"


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables: list) -> list[tuple]:
        rows = rows_of(
            get_named_queries()[name](spark, write_archive(tmp_path, tables)), *columns
        )
        return [
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_query


def quarantine_row(
    ingestion_date: str = INGESTION_DATE, mes: int = 1, cantidad: int | None = -1
) -> dict:
    return silver_row(
        ingestion_date, mes=mes, cantidad=cantidad, mes_nombre=MONTHS[mes - 1]
    )


def test_vault_to_state_mart(ask):
    silver_rows = [
        silver_row(cantidad=1),
        silver_row(cantidad=2, tipo_delito="ROBO", municipio="Villa Nueva"),
        silver_row(cantidad=4, code=1002),
        silver_row(cantidad=8, mes=2),
        silver_row(cantidad=16, modalidad=None),
    ]
    assert ask("vault_to_state_mart", silver_counts=silver_rows) == [
        (1, "ROBO", "2025-01", 3, 7),
        (1, "ROBO", "2025-02", 1, 8),
    ]


def test_vault_orphan_keys(ask):
    latest_rows = [
        silver_row(tipo_delito="ROBO"),
        silver_row(code=2),
        silver_row(code=2, mes=2),
    ]
    silver_rows = [silver_row(DEC), *latest_rows]
    actual = ask(
        "vault_orphan_keys", "hub_name", "link_rows", silver_counts=silver_rows
    )
    assert actual == [("hub_municipio", 2), ("hub_periodo", 1)]


def test_hub_key_conflicts(ask):
    silver_rows = [silver_row(municipio=name) for name in ("A", "B", "C", "C")]
    silver_rows.append(silver_row(code=2, tipo_delito="robo"))
    actual = ask(
        "hub_key_conflicts",
        "hub_name",
        "variants",
        "silver_rows",
        silver_counts=silver_rows,
    )
    assert actual == [("hub_delito", 2, 5), ("hub_municipio", 3, 4)]


def test_revision_impact(ask):
    bronze_rows = [
        bronze_row(NOV),
        bronze_row(DEC, enero=5, febrero=-1),
        bronze_row(cve_municipio=2),
    ]
    assert ask("revision_impact", bronze_counts=bronze_rows) == [
        (DEC, 1001, 2025, NOV, 12, 15, 3, 25),
        (INGESTION_DATE, 2, 2025, DEC, 0, 12, 12, None),
        (INGESTION_DATE, 1001, 2025, DEC, 15, 0, -15, -100),
    ]


def test_revisions_by_period(ask):
    previous_rows = [
        silver_row(DEC, code=code, cantidad=n)
        for code, n in {1: 5, 2: 10, 3: 5}.items()
    ]
    latest_rows = [
        silver_row(code=code, cantidad=n) for code, n in {1: 5, 2: 12, 4: 3}.items()
    ]
    actual = ask("revisions_by_period", silver_counts=previous_rows + latest_rows)
    assert actual == [(2025, 1, 4, 1, 1, 1, 20, 20, 50)]


def test_raw_file_changes(ask):
    files = [(DEC, "a", b"1"), (DEC, "b", b"22"), (DEC, "c", b"")]
    files += [
        (INGESTION_DATE, "a", b"1"),
        (INGESTION_DATE, "b", b"23"),
        (INGESTION_DATE, "d", b"444"),
    ]
    assert ask(
        "raw_file_changes",
        raw_files=[(file_id, *file) for file_id, file in enumerate(files)],
    ) == [
        ("a", "kept", 1, 1),
        ("b", "changed", 2, 2),
        ("c", "removed", 0, None),
        ("d", "added", None, 3),
    ]


def test_offence_hierarchy_totals(ask):
    silver_rows = [
        silver_row(cantidad=6),
        silver_row(code=2, cantidad=2, modalidad="Sin violencia"),
    ]
    silver_rows += [
        silver_row(cantidad=2, tipo_delito="Fraude"),
        silver_row(code=3, cantidad=0),
    ]
    columns = "depth", "total", "municipalities", "parent_pct"
    assert ask("offence_hierarchy_totals", *columns, silver_counts=silver_rows) == [
        *[(0, 10, 2, None), (1, 10, 2, 100), (2, 2, 1, 20), (2, 8, 2, 80)],
        *[(3, 2, 1, 100), (3, 8, 2, 100), (4, 2, 1, 25), (4, 2, 1, 100), (4, 6, 1, 75)],
    ]


def test_offence_specialisation(ask):
    offence_counts = [
        ("a", "Robo", 3),
        ("a", "Fraude", 1),
        ("b", "Robo", 1),
        ("b", "Fraude", 3),
    ]
    offence_counts.append(("b", "Robo", -1))
    monthly_rows = [
        monthly_row(cvegeo=code, tipo_delito=offence, incidencia=n)
        for code, offence, n in offence_counts
    ]
    assert ask("offence_specialisation", monthly_counts=monthly_rows) == [
        ("a", "Fraude", 1, 25, 50, 0.5),
        ("a", "Robo", 3, 75, 50, 1.5),
        ("b", "Fraude", 3, 75, 50, 1.5),
        ("b", "Robo", 1, 25, 50, 0.5),
    ]


def test_top_municipalities_per_state(ask):
    totals = {"d": 4, "c": 2, "b": 2, "a": 2, "e": 0}
    monthly_rows = [
        monthly_row(cvegeo=code, incidencia=n) for code, n in totals.items()
    ]
    monthly_rows.append(monthly_row(clave_entidad="02", cvegeo="z"))
    assert ask("top_municipalities_per_state", monthly_counts=monthly_rows) == [
        ("01", "Robo", 1, "d", 4, 40),
        ("01", "Robo", 2, "a", 2, 20),
        ("01", "Robo", 3, "b", 2, 20),
        ("02", "Robo", 1, "z", 1, 100),
    ]


def test_municipal_trends(ask):
    increasing_counts = [None if month == 6 else 2 * month for month in range(13)]
    silver_rows = silver_series(increasing_counts) + silver_series([5] * 11, code=2)
    assert ask("municipal_trends", silver_counts=silver_rows) == [
        (1001, "Robo", 12, 12, 2)
    ]


def test_scan_csv_inferred_and_raw_first_look(ask):
    content = b'n,x,,n,none\n\n 7 ,1,"a\nb",1.\n-3,+2.50,,99,,surplus\n' + b",1\n" * 4
    files = [
        (1, INGESTION_DATE, "a.csv", content),
        (2, INGESTION_DATE, "b.csv", b"only\n"),
    ]
    assert ask("raw_first_look", raw_files=files) == [
        (1, 1, "n", "BIGINT", [" 7 ", "-3", None, None, None]),
        (1, 2, "x", "DOUBLE", ["1", "+2.50", "1", "1", "1"]),
        (1, 3, "", "STRING", ["a\nb", *[None] * 4]),
        (1, 4, "n", "STRING", ["1.", "99", *[None] * 3]),
        (1, 5, "none", "STRING", [None] * 5),
        (2, 1, "only", "STRING", []),
    ]
    columns = "record_no", "position", "bigint_value", "double_value", "string_value"
    actual = ask("scan_csv_inferred", *columns, raw_files=files)
    assert len(actual) == 30 and [row for row in actual[:10] if any(row[2:])] == [
        *[(1, 1, 7, None, None), (1, 2, None, 1, None), (1, 3, None, None, "a\nb")],
        *[(1, 4, None, None, "1."), (2, 1, -3, None, None), (2, 2, None, 2.5, None)],
        (2, 4, None, None, "99"),
    ]
