"""Tests for data quality checks and gates, using synthetic invalid data."""

import json
from pathlib import Path

import pytest

from tallyhouse.catalog import load_equivalent_sql, get_named_queries
from tallyhouse.errors import QualityGateFailed, SnapshotNotFound
from tallyhouse.quality.checks import run_checks
from tallyhouse.quality.figures import TABLE_UNDER_TEST
from tallyhouse.quality.gates import (
    summarize_bronze_gate,
    gate_bronze,
    gate_quality,
    gate_silver,
    build_suite_checks,
)
from tallyhouse.quality.report import QualityReportStore
from tallyhouse.schema import (
    BRONZE_SCHEMA,
    QUARANTINE_SCHEMA,
    SILVER_SCHEMA,
    Expectations,
)
from tests.compare import run_sql
from tests.samples import (
    FIXED_TIMESTAMP,
    INGESTION_DATE,
    bronze_row,
    make_df,
    rows_of,
    silver_row,
)

ONE_MUNICIPALITY = Expectations(states=1, min_municipalities=1)
FULL_YEAR_ROWS = [silver_row(mes=month) for month in range(1, 13)]


def override_first_row(**overrides):
    return [FULL_YEAR_ROWS[0] | overrides, *FULL_YEAR_ROWS[1:]]


def get_failed_checks(
    silver_df, bronze=(bronze_row(),), quarantine=(), expected=ONE_MUNICIPALITY
):
    """Run the quality suite and map each failed check's name to its observed value."""
    tables = {
        TABLE_UNDER_TEST: silver_df,
        "bronze": make_df(bronze, BRONZE_SCHEMA),
        "quarantine": make_df(quarantine, QUARANTINE_SCHEMA),
    }
    results = run_checks(tables, build_suite_checks(silver_df, expected)).collect()
    assert [result.position for result in results] == list(range(1, 11))
    return {
        result.check_name: result.observed
        for result in results
        if result.status == "FAIL"
    }


def store(lake, silver_rows):
    lake.bronze.write(INGESTION_DATE, make_df([bronze_row()], BRONZE_SCHEMA))
    lake.silver.write(INGESTION_DATE, make_df(silver_rows, SILVER_SCHEMA))


@pytest.mark.parametrize(
    "rows, failing",
    [
        (FULL_YEAR_ROWS, {}),
        (
            override_first_row(municipio=None, modalidad=None),
            {"no_nulls_required_columns": 2},
        ),
        (
            override_first_row(cantidad=-5),
            {"non_negative_cantidad": 1, "total_quantity_consistency": -6},
        ),
        (override_first_row(mes=13), {"month_range": 1}),
        (override_first_row(anio=2014), {"year_range": 2014}),
        (override_first_row(mes=2), {"unique_grain": 1}),
        (override_first_row(mes=2, tipo_delito="ROBO"), {}),
        (override_first_row(clave_entidad=2), {"catalog_cardinality": 2}),
        (override_first_row(cantidad=2), {"total_quantity_consistency": 1}),
        (
            FULL_YEAR_ROWS + [silver_row(cantidad=0)] * 2,
            {"unique_grain": 1, "row_count_reconciliation": 2},
        ),
    ],
)
def test_invalid_rows_fail_only_the_expected_checks(rows, failing):
    assert get_failed_checks(make_df(rows, SILVER_SCHEMA)) == failing


def test_cardinality_check_fails_on_too_few_municipalities_with_correct_state_count():
    expected = Expectations(states=1, min_municipalities=2)
    assert get_failed_checks(
        make_df(FULL_YEAR_ROWS, SILVER_SCHEMA), expected=expected
    ) == {"catalog_cardinality": 1}


def test_reconciliation_passes_when_all_quarantined_counts_are_null():
    quarantined_rows = [silver_row(cantidad=None)]
    assert (
        get_failed_checks(
            make_df(FULL_YEAR_ROWS[1:], SILVER_SCHEMA),
            [bronze_row(enero=None)],
            quarantined_rows,
        )
        == {}
    )


def test_empty_snapshot_fails_checks_without_raising():
    expected_failures = {"not_empty": 0, "year_range": None, "catalog_cardinality": 0}
    assert get_failed_checks(make_df([], SILVER_SCHEMA), bronze=[]) == expected_failures


def test_missing_column_fails_only_dependent_checks():
    assert get_failed_checks(
        make_df(FULL_YEAR_ROWS, SILVER_SCHEMA).drop("modalidad")
    ) == {
        "required_columns": 1,
        "no_nulls_required_columns": None,
        "unique_grain": None,
        "catalog_cardinality": 1,
    }


@pytest.mark.parametrize(
    "name", [name for name in get_named_queries() if name.startswith("check_")]
)
def test_standalone_check_matches_suite_sql(spark, awkward_archive, name):
    (result,) = (
        get_named_queries()[name](spark, awkward_archive)
        .drop("message", "metrics")
        .collect()
    )
    suite_results = run_sql(load_equivalent_sql("latest_checks"), awkward_archive)
    assert result.asDict() in suite_results.drop_columns("position").to_pylist()


class TestGates:
    @pytest.mark.parametrize("gate", [gate_bronze, gate_silver, gate_quality])
    def test_gate_raises_on_missing_snapshot(self, lake, gate):
        with pytest.raises(SnapshotNotFound):
            gate(lake, lake)

    def test_bronze_gate_checks_lineage_columns_before_row_count(self, lake):
        no_lineage_df = lake.bronze.write(
            INGESTION_DATE,
            make_df([], BRONZE_SCHEMA).drop("_ingestion_date", "_source_file"),
        )
        expected_summary = (
            INGESTION_DATE,
            0,
            24,
            "_source_file,_ingestion_date",
            "FAIL",
        )
        assert rows_of(summarize_bronze_gate(no_lineage_df, INGESTION_DATE)) == [
            expected_summary
        ]
        with pytest.raises(
            QualityGateFailed, match="check 1, required_columns.*_source_file"
        ):
            gate_bronze(lake, lake)

        lake.bronze.write(INGESTION_DATE, make_df([], BRONZE_SCHEMA))
        with pytest.raises(QualityGateFailed, match="check 2, not_empty"):
            gate_bronze(lake, lake)

    def test_validates_entire_bronze_table_when_ingestion_date_is_missing(
        self, spark, tmp_path
    ):
        undated_df = make_df([bronze_row()], BRONZE_SCHEMA).drop("_ingestion_date")
        undated_df.write.parquet(str(tmp_path / "bronze_counts.parquet"))
        summary_df = get_named_queries()["validate_bronze"](spark, str(tmp_path))
        assert rows_of(summary_df) == [(None, 1, 25, "_ingestion_date", "FAIL")]

    def test_silver_gate_reports_first_failed_check(self, lake):
        store(lake, override_first_row(mes=0, cantidad=-1))
        with pytest.raises(QualityGateFailed, match="check 3, non_negative_cantidad"):
            gate_silver(lake, lake)

    def test_silver_gate_reports_null_counts_and_ignores_older_quarantine(self, lake):
        store(lake, override_first_row(municipio=None))
        lake.quarantine.write(
            "2025-01-01", make_df([silver_row(cantidad=-1)], QUARANTINE_SCHEMA)
        )
        metrics = (
            gate_silver(lake, lake)
            .filter("check_name = 'required_columns'")
            .first()
            .metrics
        )
        expected = dict.fromkeys(SILVER_SCHEMA.names, 0) | {"municipio": 1}
        assert json.loads(metrics)["null_counts"] == expected

    def test_quality_gate_writes_report_before_raising_on_medium_severity_failure(
        self, lake
    ):
        def read_report():
            (file,) = Path(
                *QualityReportStore(lake).complete_paths(INGESTION_DATE)
            ).glob("*.json")
            return json.loads(file.read_text(encoding="utf-8"))

        store(lake, FULL_YEAR_ROWS)
        with pytest.raises(QualityGateFailed, match="catalog_cardinality"):
            gate_quality(lake, lake, clock=FIXED_TIMESTAMP)
        report = read_report()
        assert report["dataset_name"] == "incidencia_delictiva_municipal"
        assert report["generated_at_utc"] == FIXED_TIMESTAMP.isoformat()
        assert list(report["summary"].values()) == [10, 9, 1, "FAIL"]
        assert [check["position"] for check in report["checks"]] == list(range(1, 11))
        assert report["checks"][7]["severity"] == "MEDIUM"
        assert report["checks"][8]["metrics"] == {
            "bronze_rows": 1,
            "quarantined_rows": 0,
            "expected_silver_rows": 12,
            "actual_silver_rows": 12,
        }
        markdown = Path(
            *QualityReportStore(lake).complete_paths(INGESTION_DATE), "report.md"
        ).read_text("utf-8")
        assert (
            "9 of 10 checks passed" in markdown
            and "8. **FAIL** `catalog_cardinality`" in markdown
        )

        gate_quality(lake, lake, expected=ONE_MUNICIPALITY)
        assert read_report()["summary"]["status"] == "PASS"
