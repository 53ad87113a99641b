"""Test that streams match their reference SQL regardless of row order, batching or interruptions."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from tallyhouse.quality.gates import gate_bronze, gate_silver
from tallyhouse.schema import (
    BRONZE_SCHEMA,
    LONG,
    QUARANTINE_SCHEMA,
    SILVER_SCHEMA,
    make_schema,
)
from tallyhouse.sources.lake import Archive, Lake
from tallyhouse.streaming.job import read_parquet_stream
from tallyhouse.streaming.loads import BronzeLoader, RawZoneLoader, VaultLoader
from tallyhouse.streaming.monitors import (
    FileQualityMonitor,
    StateMonthTotalsMonitor,
    FileVersionMonitor,
)
from tallyhouse.streaming.sinks import TieredBatchStore, UpsertTable
from tallyhouse.vault.model import LINK, LINK_KEY, SATELLITE
from tests.awkward import SCHEMAS
from tests.compare import assert_matches_sql
from tests.samples import (
    HEADER,
    RECORDS,
    bronze_row,
    csv_bytes,
    make_df,
    full_year_rows,
    get_physical_plan,
    write_raw_file,
    rows_of,
    shuffled_rows,
    silver_row,
)


@pytest.fixture
def rough_ride(spark, tmp_path, awkward_archive, interrupt, setting):
    """Stream a table in random order over three micro-batches, failing the second mid-write and restarting."""
    setting("spark.sql.shuffle.partitions", "2")

    def run_with_restart(job_factory, table_name, failure_pattern):
        source_table = pq.read_table(f"{awkward_archive}/{table_name}.parquet")
        batch_indices = np.array_split(
            np.random.default_rng(0).permutation(len(source_table)), 3
        )
        input_dir = tmp_path / "inbox"
        root = str(tmp_path / "job")
        input_dir.mkdir()

        def process_batches(*batch_ids):
            for batch_id in batch_ids:
                pq.write_table(
                    source_table.take(batch_indices[batch_id]),
                    input_dir / f"{batch_id}.parquet",
                )
            job = job_factory(spark, root)
            job.catch_up(
                read_parquet_stream(
                    spark, str(input_dir), SCHEMAS[table_name], files_per_batch=1
                )
            )
            return job

        with interrupt(failure_pattern.format(batch="batch=0*1")):
            process_batches(0, 1)
        return process_batches(2)

    return run_with_restart


@pytest.mark.parametrize(
    "monitor, table, statement",
    [
        (FileVersionMonitor, "downloads", "stream_new_downloads"),
        (FileQualityMonitor, "silver_counts", "stream_quality_monitor"),
        (StateMonthTotalsMonitor, "bronze_counts", "stream_state_month_totals"),
    ],
)
def test_monitors_match_sql_after_restart(
    rough_ride, awkward_archive, monitor, table, statement
):
    job = rough_ride(monitor, table, "table/{batch}")
    assert_matches_sql(job.result(), statement, awkward_archive)


def test_monitor_uses_configured_state_store_count(
    spark, setting, awkward_archive, tmp_path
):
    setting("spark.sql.shuffle.partitions", "2000")
    stream_df = read_parquet_stream(
        spark, f"{awkward_archive}/silver_counts.parquet", SILVER_SCHEMA
    )
    FileQualityMonitor(spark, str(tmp_path), state_stores=3).catch_up(stream_df)
    state_store_dirs = list(tmp_path.glob("_checkpoint/state/0/[0-9]*"))
    assert len(state_store_dirs) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_bronze_load_matches_sql_after_restart(spark, rough_ride, awkward_archive):
    def create_job(spark, root):
        manifests = Archive(spark, awkward_archive).raw_manifests
        return BronzeLoader(Lake(spark, root), lambda *dates: manifests)

    job = rough_ride(create_job, "raw_files", "load_log/{batch}")
    assert_matches_sql(
        job.result().drop("reason"), "stream_raw_to_bronze", awkward_archive
    )
    bronze_df = job.lake.bronze.read_all()
    assert bronze_df.schema == BRONZE_SCHEMA and job.lake.bronze.dates() == [
        "2026-04-16",
        "2026-05-19",
    ]
    assert bronze_df.count() == sum(
        row_count for (row_count,) in rows_of(job.result(), "bronze_rows")
    )
    extras_df = job.lake.extras.latest().withColumn("file_id", expr("bigint(file_id)"))
    assert_matches_sql(extras_df, "bronze_extra_columns", awkward_archive)


def test_vault_load_matches_sql_after_restart(rough_ride, awkward_archive, monkeypatch):
    monkeypatch.setattr(TieredBatchStore, "FAN_IN", 2)
    job = rough_ride(VaultLoader, "silver_counts", "{batch}/.*/link")
    assert_matches_sql(job.result(), "stream_vault_load", awkward_archive)
    satellite_df = job.table(SATELLITE)
    assert satellite_df.join(job.table(LINK), LINK_KEY, "anti").isEmpty()
    assert satellite_df.filter(
        "NOT hashdiff <=> sha2('SAT_INCIDENCIA|' || cantidad, 256)"
    ).isEmpty()


def test_replaying_unacknowledged_vault_batch_is_idempotent(spark, tmp_path):
    job = VaultLoader(spark, str(tmp_path))
    for batch_id in (0, 0, 1):
        job.write_batch(make_df([silver_row()], SILVER_SCHEMA), batch_id)
    assert rows_of(job.result(), "row_count") == [(1,)] * 6


def test_vault_batch_reads_compacted_runs_and_prunes_by_key_range(
    spark, tmp_path, setting
):
    setting("spark.sql.maxMetadataStringLength", "2000")
    job = VaultLoader(spark, str(tmp_path))
    job.runs.FAN_IN = 2
    for batch_id in range(5):
        job.write_batch(
            make_df([silver_row(anio=2020 + batch_id)], SILVER_SCHEMA), batch_id
        )
    assert job.table(LINK).count() == 5
    assert {file.split("/")[-4][-1] for file in job.table(LINK).inputFiles()} == {
        "3",
        "4",
    }

    inserts = job.unseen_rows(make_df([silver_row(anio=2021)], SILVER_SCHEMA))
    for name in (LINK, SATELLITE):
        assert inserts[name].isEmpty()
        assert f"EqualTo(key_range,{21 * 256 + 0xF3})" in get_physical_plan(
            inserts[name]
        )


def test_vault_batch_of_new_years_does_not_shuffle_monthly_rows(spark, tmp_path):
    job = VaultLoader(spark, str(tmp_path))
    with shuffled_rows() as shuffle_row_counts:
        for batch_id, ingestion_date in enumerate(["2026-01-01", "2026-02-01"]):
            job.write_batch(
                make_df(full_year_rows(50, ingestion_date), SILVER_SCHEMA), batch_id
            )
    assert (job.table(LINK).count(), job.table(SATELLITE).count()) == (600, 1200)
    assert max(shuffle_row_counts) < 200
    for file in (
        *tmp_path.rglob(f"{LINK}/*.parquet"),
        *tmp_path.rglob(f"{SATELLITE}/*.parquet"),
    ):
        key_ranges = pq.ParquetFile(file).read()["key_range"].to_pylist()
        assert key_ranges == sorted(key_ranges)


@pytest.mark.parametrize("lacking", [[], ["year_hash"]])
def test_vault_stream_deduplicates_by_key_and_count(spark, tmp_path, lacking):
    counts = [-(2**63), -33, -1, 0, 1, 31, 32, 2**63 - 1]
    first_df, second_df = (
        make_df(
            [
                silver_row(cantidad=count)
                for count in [*batch_counts, *batch_counts, None]
            ],
            SILVER_SCHEMA,
        )
        for batch_counts in (counts[:5], counts[3:])
    )
    job = VaultLoader(spark, str(tmp_path))
    inserts = {
        name: df.drop(*lacking) for name, df in job.unseen_rows(first_df).items()
    }
    job.runs.append(inserts, 0, sorted_by="key_range")
    job.write_batch(second_df, 1)
    assert rows_of(job.table(SATELLITE), "cantidad") == [(count,) for count in counts]


def test_upserts_survive_compaction_and_reads_skip_superseded_batches(spark, tmp_path):
    schema = make_schema(key=LONG, release=LONG, value=LONG)
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], newest_by=["release"])
    table.COMPACT_EVERY = 3
    batches = [[(1, 1, 10), (2, 5, 20)], [(1, 1, 11)], [], [(3, 1, 30)], [(2, 4, 99)]]
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.upsert(make_df(batches[batch_id], schema), batch_id)
    assert rows_of(table.read()) == [(1, 1, 11), (2, 5, 20), (3, 1, 30)]
    assert {file.split("/")[-3][-1] for file in table.read().inputFiles()} == {"3", "4"}


def test_raw_zone_loader_streams_to_bronze_and_logs_empty_files_once(
    lake, setting, limit
):
    setting("spark.sql.sources.binaryFile.maxLength", "10")
    limit("sources.raw.BLOCK_BYTES", 200)
    release_csv = csv_bytes([HEADER, *RECORDS])
    for ingestion_date, content in {
        "2026-02-01": release_csv,
        "2026-03-01": b"",
        "2026-01-01": release_csv,
    }.items():
        write_raw_file(lake, "a b%2A+.csv", content, ingestion_date)
        load_log_df = RawZoneLoader(lake).catch_up(lake.raw.arrivals())
    log_rows = rows_of(load_log_df, "status", "bronze_rows", "null_cells", "total")
    assert log_rows == [("bad_header", 0, 0, 0), *[("loaded", 4, 1, 242)] * 2]
    assert rows_of(gate_bronze(lake, lake, "2026-02-01"), "status") == [("PASS",)] * 2
