"""Tests for the ingestion jobs. All malformed files and unsafe filenames are synthetic test data."""

import hashlib
import json
import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import unix_seconds

from tallyhouse.analytics.exploration import pareto_curve
from tallyhouse.errors import QualityGateFailed, SnapshotNotFound
from tallyhouse.plans.bronze import load_bronze, get_rejected_files_layer
from tallyhouse.plans.landing import land_downloads, land_folder
from tallyhouse.plans.monthly import load_monthly
from tallyhouse.plans.queries import manifest_audit, scan_csv_year
from tallyhouse.plans.refresh import refresh
from tallyhouse.quality.report import QualityReportStore
from tallyhouse.schema import (
    BRONZE_SCHEMA,
    DOWNLOADS_SCHEMA,
    LINEAGE_COLUMNS,
    MANIFEST_SCHEMA,
    MONTHLY_SCHEMA,
    SILVER_SCHEMA,
    Expectations,
)
from tests.samples import (
    FIXED_TIMESTAMP,
    INGESTION_DATE,
    HEADER,
    RECORDS,
    bronze_row,
    csv_bytes,
    get_file_mtimes,
    make_df,
    layer,
    make_manifest,
    write_raw_file,
    rows_of,
    silver_row,
)

RELEASE = csv_bytes([HEADER, *RECORDS])
TWO_STATES = Expectations(states=2, min_municipalities=2, periods=24)
EXPECTED_INVENTORY = [
    ("bronze", 4, 242),
    ("hub_delito", 3, None),
    ("hub_entidad", 2, None),
    ("hub_municipio", 2, None),
    ("hub_periodo", 24, None),
    ("link_municipio_delito_periodo", 46, None),
    ("quarantine", 2, -1),
    ("sat_incidencia_mensual", 46, 243),
    ("silver", 46, 243),
]


class TestLanding:
    def land(self, lake, *downloads):
        rows = [
            (
                download_id,
                "https://datos.example/año",
                name,
                FIXED_TIMESTAMP + timedelta(hours=hours),
                content,
            )
            for download_id, (name, hours, content) in enumerate(downloads)
        ]
        return land_downloads(make_df(rows, DOWNLOADS_SCHEMA), lake)

    def test_writes_unmodified_bytes_with_utf8_manifest(self, lake):
        self.land(lake, ("a b.csv.gz", 2, RELEASE), ("a b.csv.gz", 1, b"older"))
        partition_dir = Path(lake.raw.path(INGESTION_DATE))
        assert (partition_dir / "a b.csv.gz").read_bytes() == RELEASE
        manifest = json.loads(
            (partition_dir / "a b.csv.gz.manifest.json").read_text(encoding="utf-8")
        )
        assert list(manifest) == MANIFEST_SCHEMA.names
        assert manifest["source_url"] == "https://datos.example/año"
        assert manifest["file_sha256"] == hashlib.sha256(RELEASE).hexdigest()
        assert len(list(partition_dir.iterdir())) == 2

    def test_rerun_overwrites_only_matching_file_in_same_partition(self, lake):
        self.land(
            lake, ("a.csv", -1, b"eve"), ("a.csv", 1, b"first"), ("b.csv", 1, b"other")
        )
        previous_day_mtimes = get_file_mtimes(lake.raw.path("2026-01-14"))
        self.land(lake, ("a.csv", 2, b"second"))
        assert rows_of(lake.raw.release().passages, "text") == [("other",), ("second",)]
        assert get_file_mtimes(lake.raw.path("2026-01-14")) == previous_day_mtimes

    def test_unsafe_filenames_round_trip_without_path_traversal(self, lake):
        names = sorted(
            ["../../x.csv", "_x", ".x", "..", "x.manifest.json", "año+%41:*.csv"]
        )
        self.land(lake, *((name, 0, b"x") for name in names))
        assert [name for (name,) in rows_of(lake.raw.latest(), "raw_filename")] == names
        parent_dirs = {path.parent.name for path in get_file_mtimes(lake.root)}
        assert parent_dirs == {f"ingestion_date={INGESTION_DATE}", "_status"}

    def test_downloaded_files_are_streamed_during_landing_and_audit(
        self, spark, lake, tmp_path, setting
    ):
        setting("spark.sql.sources.binaryFile.maxLength", "10")
        contents = {"empty.csv": b"", "large ñ.csv": RELEASE * 9000}
        (tmp_path / "fetched").mkdir()
        for name, content in contents.items():
            (tmp_path / "fetched" / name).write_bytes(content)
            os.utime(tmp_path / "fetched" / name, (FIXED_TIMESTAMP.timestamp(),) * 2)
        landed_df = land_folder(str(tmp_path / "fetched"), lake)
        assert rows_of(landed_df, "raw_filename", "ingestion_date", "file_sha256") == [
            (name, INGESTION_DATE, hashlib.sha256(content).hexdigest())
            for name, content in contents.items()
        ]
        assert rows_of(manifest_audit(spark, lake.root), "status") == [("ok",)] * 2


class TestBronze:
    def test_lineage_columns_use_manifest_and_load_timestamp(self, lake):
        write_raw_file(lake, "old.csv", RELEASE, "2025-01-01")
        write_raw_file(
            lake,
            "a b.csv",
            RELEASE,
            manifest=make_manifest(RELEASE, file_sha256="unverified"),
        )
        source_file = f"ingestion_date={INGESTION_DATE}/a b.csv"
        expected_lineage = (
            "REGISTRO",
            "2026-01-15T00:00:00+00:00",
            source_file,
            "unverified",
            INGESTION_DATE,
        )
        assert (
            rows_of(load_bronze(lake, clock=FIXED_TIMESTAMP), *LINEAGE_COLUMNS)
            == [expected_lineage] * 4
        )
        assert lake.bronze.dates() == [INGESTION_DATE]

    def test_reports_each_rejected_file_with_reason(self, lake):
        write_raw_file(lake, "alone.csv", RELEASE, manifest=False)
        write_raw_file(lake, "cut.csv", RELEASE, manifest="{")
        write_raw_file(
            lake, "drifted.csv", csv_bytes([["ano", *HEADER[:-2]], *RECORDS])
        )
        write_raw_file(
            lake, "stale.csv", RELEASE, manifest=make_manifest(RELEASE, "2020-01-01")
        )
        assert load_bronze(lake).count() == 0
        assert rows_of(
            get_rejected_files_layer(lake, "bronze").latest().drop("ingestion_date")
        ) == [
            ("alone.csv", "bad_manifest", "no manifest"),
            ("cut.csv", "bad_manifest", "manifest is unreadable or undated"),
            ("drifted.csv", "bad_header", "lacks diciembre, noviembre; repeats ano"),
            ("stale.csv", "bad_manifest", "manifest is of another date"),
        ]

    def test_directory_manifest_applies_to_named_file_unless_file_manifest_exists(
        self, lake
    ):
        write_raw_file(lake, "a.csv", RELEASE, manifest=False)
        write_raw_file(lake, "b.csv", RELEASE, manifest=False)
        manifest_json = make_manifest(
            RELEASE, raw_filename="a.csv", record_source="CARPETA"
        )
        write_raw_file(lake, "metadata.json", manifest_json.encode(), manifest=False)
        assert rows_of(load_bronze(lake), "_record_source") == [("CARPETA",)] * 4
        write_raw_file(lake, "a.csv", RELEASE)
        assert rows_of(load_bronze(lake), "_record_source") == [("REGISTRO",)] * 4

    def test_empty_file_is_reported_as_rejected(self, lake):
        write_raw_file(lake, "an empty.csv", b"")
        load_bronze(lake)
        rejected_df = get_rejected_files_layer(lake, "bronze").latest()
        assert rows_of(rejected_df, "raw_filename", "status") == [
            ("an empty.csv", "bad_header")
        ]

    def test_rejects_only_file_containing_oversized_record(self, lake, limit):
        limit("sources.raw.BLOCK_BYTES", 100)
        limit("sources.raw.MOST_RECORD_BYTES", 1000)
        write_raw_file(lake, "cut.csv", RELEASE + b'"never closed\n' + b"1\n" * 2000)
        write_raw_file(lake, "sound.csv", RELEASE)
        assert load_bronze(lake).count() == 4
        rejected_df = get_rejected_files_layer(lake, "bronze").latest()
        assert rows_of(rejected_df, "raw_filename", "status") == [
            ("cut.csv", "bad_record")
        ]

    def test_extra_columns_are_stored_separately_and_cleared_when_absent_on_rerun(
        self, lake
    ):
        records_with_note = ([note, *RECORDS[0]] for note in ("x", ""))
        write_raw_file(
            lake, "a.csv", csv_bytes([["Nota Nº", *HEADER], [], *records_with_note])
        )
        load_bronze(lake)
        columns = "record_no", "position", "column_name", "value", "ano"
        extras = rows_of(lake.extras.latest(), *columns)
        assert extras == [(1, 1, "nota_no", "x", 2025), (2, 1, "nota_no", None, 2025)]
        write_raw_file(lake, "a.csv", RELEASE)
        load_bronze(lake)
        assert (
            lake.extras.dates() == [INGESTION_DATE] and lake.extras.latest().isEmpty()
        )

    def test_csv_scan_logs_skipped_files(self, spark, lake, caplog):
        write_raw_file(lake, "a.csv", RELEASE)
        write_raw_file(lake, "drifted.csv", csv_bytes([HEADER[1:], *RECORDS]))
        assert scan_csv_year(spark, lake.root).count() == 3
        assert (
            f"1 raw files of {INGESTION_DATE} were left out, such as drifted.csv (lacks ano)"
            in caplog.text
        )

    @pytest.mark.parametrize("job", [load_bronze, load_monthly, refresh])
    def test_raises_when_raw_release_is_missing(self, lake, job):
        with pytest.raises(SnapshotNotFound):
            job(lake)


def test_load_monthly_fills_nulls_keeps_negatives_and_overwrites_table(lake):
    write_raw_file(lake, "a.csv", RELEASE, manifest=False)
    write_raw_file(lake, "b.csv", csv_bytes([HEADER[1:]]))
    assert load_monthly(lake, year=2024).count() == 12
    load_monthly(lake, clock=FIXED_TIMESTAMP)

    assert lake.monthly.schema == MONTHLY_SCHEMA
    agg_exprs = [
        "count(*)",
        "sum(incidencia)",
        "count_if(incidencia = 0)",
        "count(DISTINCT entidad)",
    ]
    assert rows_of(lake.monthly.selectExpr(*agg_exprs)) == [(36, 242, 1, 3)]
    assert (
        lake.monthly.select(unix_seconds("load_date")).first()[0]
        == FIXED_TIMESTAMP.timestamp()
    )
    assert rows_of(get_rejected_files_layer(lake, "monthly").latest(), "reason") == [
        ("lacks ano",)
    ]


class TestRefresh:
    def test_resumes_after_interruptions_without_rewriting_completed_layers(
        self, lake, interrupt
    ):
        write_raw_file(lake, "a.csv", RELEASE)
        completed_layer_mtimes = {}
        for zone in ("bronze", "silver", "vault", "reports/vault_validation"):
            with interrupt(f"lake/{zone}/"):
                refresh(lake, expected=TWO_STATES)
            for store in (lake.bronze, lake.silver, lake.vault):
                if store.dates():
                    mtimes = get_file_mtimes(store.root)
                    assert (
                        completed_layer_mtimes.setdefault(store.root, mtimes) == mtimes
                    )
        assert len(completed_layer_mtimes) == 3

        inventory_df = refresh(lake, expected=TWO_STATES)
        assert (
            rows_of(inventory_df, "table_name", "row_count", "total")
            == EXPECTED_INVENTORY
        )
        curve_df = pareto_curve(lake.silver.latest(), measure="cantidad")
        assert rows_of(curve_df, "entidad", "total") == [
            ("Aguascalientes", 78),
            ("Guanajuato", 165),
        ]

        mtimes_before_rerun = get_file_mtimes(lake.root)
        refresh(lake, expected=TWO_STATES)
        assert get_file_mtimes(lake.root) == mtimes_before_rerun

    def test_quality_gate_failure_is_recorded_and_raises_only_in_strict_mode(
        self, lake
    ):
        write_raw_file(lake, "a.csv", RELEASE)
        for _ in range(2):
            with pytest.raises(QualityGateFailed, match="check 8, catalog_cardinality"):
                refresh(lake)
        assert lake.vault.dates() == []
        assert (
            QualityReportStore(lake).summaries().first().failed_names
            == "catalog_cardinality"
        )
        assert (
            rows_of(refresh(lake, strict=False), "table_name", "row_count", "total")
            == EXPECTED_INVENTORY
        )

        refresh(lake, expected=TWO_STATES)
        assert QualityReportStore(lake).summaries().first().status == "PASS"

    def test_processes_late_arriving_files_for_same_ingestion_date(self, lake):
        def land_and_refresh(name):
            download = (1, "https://datos.example", name, FIXED_TIMESTAMP, RELEASE)
            land_downloads(make_df([download], DOWNLOADS_SCHEMA), lake)
            refresh(lake, expected=TWO_STATES)

        land_and_refresh("a.csv")
        with pytest.raises(QualityGateFailed, match="unique_grain"):
            land_and_refresh("copy.csv")
        assert lake.silver.latest().count() == 92
