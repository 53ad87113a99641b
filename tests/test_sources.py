"""Tests for storage and parsing, using synthetic malformed CSV and JSON."""

import csv
import io
import random
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.errors import SnapshotNotFound, TallyhouseError
from tallyhouse.schema import BRONZE_SCHEMA, QUARANTINE_SCHEMA
from tallyhouse.session import tune_scans
from tallyhouse.sources import blocks, delimited
from tallyhouse.sources.files import HadoopFolder
from tallyhouse.sources.lake import Archive, open_layers
from tallyhouse.sources.manifests import parse_manifests
from tallyhouse.sources.scratch import create_scratch_dir, get_checkpoint_dir
from tests.samples import (
    INGESTION_DATE,
    bronze_row,
    csv_bytes,
    get_file_mtimes,
    make_df,
    get_physical_plan,
    write_raw_file,
    rows_of,
)

EARLIER_DATE = "2025-12-17"


def parse_csv_with_stdlib(content: bytes) -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
        if row
    ]


class TestSnapshots:
    def test_rerun_overwrites_only_its_own_partition_even_when_empty(self, lake):
        for ingestion_date in (EARLIER_DATE, INGESTION_DATE):
            lake.bronze.write(
                ingestion_date, make_df([bronze_row(ingestion_date)], BRONZE_SCHEMA)
            )
        original_mtimes = get_file_mtimes(lake.bronze.path(EARLIER_DATE))
        lake.bronze.write(INGESTION_DATE, make_df([], BRONZE_SCHEMA))

        assert lake.bronze.dates() == [EARLIER_DATE, INGESTION_DATE]
        assert lake.bronze.latest().count() == 0
        assert lake.bronze.latest().columns == BRONZE_SCHEMA.names
        assert get_file_mtimes(lake.bronze.path(EARLIER_DATE)) == original_mtimes

    def test_snapshots_are_zstd_parquet_partitioned_by_date(self, lake):
        lake.bronze.write(INGESTION_DATE, make_df([bronze_row()], BRONZE_SCHEMA))
        (file,) = Path(lake.root).glob(
            f"bronze/registro/*/ingestion_date={INGESTION_DATE}/*/*.parquet"
        )
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"

    def test_resolve_ignores_partially_written_snapshot(self, lake, interrupt):
        df = make_df([bronze_row()] * 2, BRONZE_SCHEMA)
        lake.bronze.write(EARLIER_DATE, df)
        with interrupt(INGESTION_DATE):
            lake.bronze.write(INGESTION_DATE, df)
        assert lake.bronze.resolve() == EARLIER_DATE
        with pytest.raises(SnapshotNotFound, match=INGESTION_DATE):
            lake.bronze.resolve(INGESTION_DATE)

    @pytest.mark.parametrize("foreign", [False, True])
    def test_snapshot_stays_readable_until_rerun_succeeds(
        self, lake, interrupt, foreign
    ):
        df = make_df([bronze_row()] * 3, BRONZE_SCHEMA)
        if foreign:
            df.write.parquet(lake.bronze.path(INGESTION_DATE))
        else:
            lake.bronze.write(INGESTION_DATE, df)
        with interrupt(INGESTION_DATE):
            lake.bronze.write(INGESTION_DATE, df)
        previous_df = lake.bronze.latest()
        lake.bronze.write(INGESTION_DATE, df.limit(2))
        assert (previous_df.count(), lake.bronze.latest().count()) == (3, 2)

    def test_external_snapshot_is_visible_only_after_commit(self, lake):
        make_df([bronze_row(EARLIER_DATE)], BRONZE_SCHEMA).write.parquet(
            lake.bronze.path(EARLIER_DATE)
        )
        make_df([bronze_row()], BRONZE_SCHEMA).write.parquet(
            lake.bronze.path(INGESTION_DATE)
        )
        Path(lake.bronze.path(INGESTION_DATE), "_temporary").mkdir()
        assert lake.bronze.dates() == [EARLIER_DATE]

    def test_open_layers_does_not_modify_session_config(self, spark, sample_archive):
        session = spark.newSession()
        original_conf = session.conf.getAll
        open_layers(session, sample_archive).silver.latest()
        assert session.conf.getAll == original_conf

    def test_open_layers_raises_when_path_has_no_data(self, spark, tmp_path):
        with pytest.raises(SnapshotNotFound, match="no archive"):
            open_layers(spark, str(tmp_path / "mistyped"))

    def test_missing_snapshot_reads_as_empty_but_resolve_raises(self, lake):
        assert lake.quarantine.read(INGESTION_DATE).schema == QUARANTINE_SCHEMA
        with pytest.raises(SnapshotNotFound):
            lake.quarantine.resolve()

    def test_archive_quarantine_table_is_optional(self, spark, tmp_path):
        assert (
            Archive(spark, str(tmp_path)).quarantine.read(INGESTION_DATE).count() == 0
        )


class TestScratch:
    def cluster(self, conf):
        spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
        return Mock(sparkContext=spark_context, conf=conf)

    def test_cluster_uses_configured_checkpoint_dir(self):
        session = self.cluster({"spark.checkpoint.dir": "hdfs:///shared"})
        assert get_checkpoint_dir(session) == "hdfs:///shared"
        session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")

    def test_cluster_without_checkpoint_dir_raises(self):
        with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(self.cluster({}))

    def test_scratch_dirs_are_unique_and_under_checkpoint_dir(self, spark):
        first_dir = create_scratch_dir(spark)
        second_dir = create_scratch_dir(spark)
        assert first_dir != second_dir and first_dir.startswith(
            get_checkpoint_dir(spark)
        )

    def test_make_temporary_rejects_existing_dir(self, spark, tmp_path):
        with pytest.raises(FileExistsError):
            HadoopFolder(spark, str(tmp_path)).make_temporary()

    def test_tune_scans_preserves_user_config(self, spark, setting):
        setting("spark.sql.files.openCostInBytes", "9m")
        assert tune_scans(spark).conf.get("spark.sql.files.openCostInBytes") == "9m"


class TestDelimited:
    TEXTS = st.lists(
        st.text('aa,""\n\r ñ\x85$\\', max_size=40), min_size=50, max_size=100
    )

    def assert_read_like_the_csv_module(self, chunks_df, contents: dict[str, bytes]):
        parsed = {
            name: parse_csv_with_stdlib(content) for name, content in contents.items()
        }
        expected = [
            (name, *record)
            for name, rows in parsed.items()
            for record in enumerate(rows)
        ]
        actual = rows_of(
            delimited.parse_numbered_records(chunks_df),
            "raw_filename",
            "record_no",
            "fields",
        )
        assert actual == sorted(expected)
        expected_headers = [
            (name, rows[0] if rows else []) for name, rows in parsed.items()
        ]
        assert rows_of(
            delimited.parse_headers(chunks_df), "raw_filename", "header"
        ) == sorted(expected_headers)

    @settings(max_examples=4)
    @given(TEXTS)
    def test_parser_matches_stdlib_csv_on_arbitrary_text(self, texts):
        contents = {
            str(index): text.encode("latin-1") for index, text in enumerate(texts)
        }
        rows = [(name, name, content) for name, content in contents.items()]
        files_df = make_df(rows, "file_id string, raw_filename string, content binary")
        self.assert_read_like_the_csv_module(
            delimited.files_to_chunks(files_df), contents
        )

    @pytest.mark.parametrize("block_bytes", [1, 7, 1000])
    def test_malformed_quotes_parse_consistently_across_block_sizes(
        self, lake, limit, block_bytes
    ):
        rng = random.Random(block_bytes)
        alphabet = b'aa,""\n\r \xf1'
        contents = {
            f"{n}.csv": bytes(rng.choices(alphabet, k=n % 60)) for n in range(150)
        }
        for name, content in contents.items():
            write_raw_file(lake, name, content, manifest=False)
        limit("sources.raw.BLOCK_BYTES", block_bytes)
        self.assert_read_like_the_csv_module(lake.raw.release().passages, contents)

    @settings(max_examples=2000)
    @given(st.text('a,"\n\r', max_size=40).map(str.encode), st.integers(1, 9))
    def test_split_offsets_align_with_record_boundaries(self, content, block_size):
        offsets = range(0, len(content), block_size)
        summaries = [
            blocks.summarize_block(content[offset : offset + block_size])
            | {"start": offset}
            for offset in offsets
        ]
        spans = pairwise([0, *blocks.find_split_offsets(summaries), len(content)])
        parsed_chunks = [
            parse_csv_with_stdlib(content[start:end]) for start, end in spans
        ]
        expected = parse_csv_with_stdlib(content)
        assert (
            sum(parsed_chunks, []) == expected and parsed_chunks[0][:1] == expected[:1]
        )

    def test_long_fields_are_not_truncated(self, lake, limit):
        limit("sources.raw.BLOCK_BYTES", 100_000)
        long_field = 'línea "citada",\n' * 50_000
        write_raw_file(lake, "long.csv", csv_bytes([[long_field, *"x" * 20_000]]))
        ((fields,),) = rows_of(delimited.records(lake.raw.release().passages), "fields")
        assert fields[0] == long_field and len(fields) == 20_001

    def test_large_file_is_read_in_chunks_without_shuffling_text(self, lake, limit):
        limit("sources.raw.BLOCK_BYTES", 2000)
        rng = random.Random(0)
        field_values = [
            "año",
            "a,b",
            'dijo "no"',
            "dos\r\nlíneas",
            "\n\n",
            "x\n" * 400,
            "",
            "\xa0\x85",
        ]
        rows = [
            ["Año", "con\nsalto"],
            *(rng.choices(field_values, k=3) for _ in range(200)),
        ]
        contents = {
            "large one.csv": b'\r\nTubo 3" x\n' + csv_bytes(rows),
            "small.csv": b"h\n1\n",
        }
        for name, content in contents.items():
            write_raw_file(lake, name, content)
        chunks_df = lake.raw.release().passages
        self.assert_read_like_the_csv_module(chunks_df, contents)
        assert max(len(text) for (text,) in rows_of(chunks_df, "text")) < 5000
        plan_after_read, _ = get_physical_plan(delimited.records(chunks_df)).split(
            "ArrowEvalPython"
        )
        assert "Exchange" not in plan_after_read


def test_manifest_must_be_a_single_valid_json_object():
    valid_json = '{"record_source": "R", "file_size_mb": "no number"}'
    bodies = [
        valid_json,
        valid_json[:-1],
        f"[{valid_json}]",
        valid_json + "x",
        valid_json * 2,
        valid_json.replace('"', "'"),
        "",
    ]
    parsed_df = parse_manifests(make_df([(body,) for body in bodies], "body string"))
    sources = [row[0] for row in parsed_df.select("manifest.record_source").collect()]
    assert sources == ["R", *[None] * 6]
