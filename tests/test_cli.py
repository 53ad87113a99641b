"""End-to-end CLI tests, from a synthetic download to the final report."""

import pyarrow.parquet as pq

from tallyhouse.catalog import get_named_queries
from tallyhouse.cli import main
from tests.samples import HEADER, RECORDS, csv_bytes

SMALL_DATASET_ARGS = ["--states", "2", "--min-municipalities", "2", "--periods", "24"]


def test_cli_processes_downloaded_file_end_to_end(empty_archive, tmp_path, capsys):
    download_dir = tmp_path / "fetched"
    lake_root = str(tmp_path / "lake")
    output_dir = str(tmp_path / "out")
    download_dir.mkdir()
    (download_dir / "conteos 2025.csv").write_bytes(csv_bytes([HEADER, *RECORDS]))
    steps = [
        ["land", str(download_dir)],
        ["peek"],
        ["profile-raw"],
        ["bronze", "--clock", "2026-01-15T06:00:00"],
        ["validate-bronze"],
        ["silver"],
        ["backfill"],
        ["rerun"],
        ["validate-silver"],
        ["quality", *SMALL_DATASET_ARGS],
        ["vault"],
        ["validate-vault", *SMALL_DATASET_ARGS],
        ["refresh", *SMALL_DATASET_ARGS],
        ["mart"],
        ["merge", "current"],
        ["context", "census_areas", f"{empty_archive}/census_areas.parquet"],
        ["rates"],
        ["repair"],
        ["monthly"],
        ["report"],
        ["stream", "bronze"],
        ["stream", "silver", "--arrivals", f"{lake_root}/bronze"],
        [
            "stream",
            "file-quality",
            "--arrivals",
            f"{lake_root}/silver",
            "--state-stores",
            "2",
        ],
        ["query", "manifest_audit"],
        ["sql", "SELECT sum(cantidad) AS total FROM silver", "--out", output_dir],
    ]
    for command, *arguments in steps:
        assert (
            main([command, lake_root, *arguments, "--source-system", "OTRO"]) == 0
        ), command
    assert pq.read_table(output_dir).to_pylist() == [{"total": 243}]
    assert "cve_municipio" in capsys.readouterr().out


def test_list_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
