"""Tests for WARC archives. All pages, malicious URLs and corrupted records are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pytest

from tallyhouse.llm.warc import read_archive, write_archive
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.samples import FIXED_TIMESTAMP, make_df, rows_of

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
EDGE_CASE_PAGES = [
    (7, "http://a.example/", "<p>same</p>"),
    (-3, "http://z.example/\r\nWARC-Type: forged", "<p>same</p>"),
    (None, "http://b.example/", "<p>same</p>"),
    (None, "http://c.example/", "unnumbered"),
    (4, None, None),
    (5, "", ""),
    (6, "http://ñ.example/a b", WARC_LIKE_PAYLOAD),
    (6, "http://ñ.example/a b", WARC_LIKE_PAYLOAD),
    (2**63 - 1, "http://long.example/", generate_text(400_000, 0)),
]
MANY_PAGES = [
    (n, f"http://h{n % 7}.example/{n}", generate_text(150, n % 250)) for n in range(300)
]
SMALL_FILE_OPTIONS = {"shard_bytes": 100_000, "file_bytes": 20_000}


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


def members(data: bytes) -> list[bytes]:
    decompressed_members = []
    while data:
        decompressor = zlib.decompressobj(31)
        decompressed_members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return decompressed_members


@pytest.fixture(scope="module")
def many(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    manifest_df = write_archive(
        make_df(MANY_PAGES, PAGES_SCHEMA),
        str(archive_dir),
        FIXED_TIMESTAMP,
        **SMALL_FILE_OPTIONS,
    )
    return archive_dir, manifest_df.collect()


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    write_archive(
        with_conflicting_columns(make_df(EDGE_CASE_PAGES, PAGES_SCHEMA)),
        str(tmp_path),
        FIXED_TIMESTAMP,
    )
    expected = []
    for page_id, _, html in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other in EDGE_CASE_PAGES
            if (other or "") == (html or "") and n is not None
        ]
        canonical_id = min(matching_ids, default=None)
        record_fields = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        expected.append((page_id, len(payload), digest(payload), *record_fields))
    records_df = read_archive(spark, str(tmp_path))
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert sorted(rows_of(records_df, *columns), key=repr) == sorted(expected, key=repr)
    urls = dict(rows_of(records_df, "page_id", "url"))
    assert urls[-3] == "http://z.example/%0D%0AWARC-Type:%20forged"
    assert urls[4] == urls[5] == "about:blank"


def test_payloads_below_revisit_threshold_are_written_as_responses(spark, tmp_path):
    write_archive(
        make_df(EDGE_CASE_PAGES[:6], PAGES_SCHEMA),
        str(tmp_path),
        FIXED_TIMESTAMP,
        revisit_bytes=1,
    )
    revisits_df = read_archive(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert rows_of(revisits_df, "page_id") == [(None,), (7,)]


def test_files_are_sorted_by_url_rotated_by_size_and_listed_in_manifest(many):
    archive_dir, manifest = many
    files = read_warc_files(archive_dir)
    manifest_by_file = {entry.file: (entry.bytes, entry.sha256) for entry in manifest}
    assert manifest_by_file == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert 3 < len({entry.shard for entry in manifest}) < len(files)
    assert max(map(len, files.values())) <= SMALL_FILE_OPTIONS["file_bytes"]
    archive_text = gzip.decompress(b"".join(files.values())).decode()
    assert re.findall(r"\nWARC-Target-URI: (\S+)", archive_text) == sorted(
        p[1] for p in MANY_PAGES
    )
    assert not list(archive_dir.glob(".*.open"))


def test_each_gzip_member_is_one_well_formed_record(many):
    types_by_id, references = {}, []
    for data in read_warc_files(many[0]).values():
        for index, record in enumerate(members(data)):
            header, _, body = record.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            block = body[:-4]
            assert (version, body[-4:]) == ("WARC/1.1", b"\r\n\r\n")
            assert (fields["WARC-Type"] == "warcinfo") == (index == 0)
            assert fields["Content-Length"] == str(len(block))
            assert fields["WARC-Block-Digest"] == f"sha1:{digest(block)}"
            assert fields["WARC-Date"] == "2026-01-15T00:00:00Z"
            assert fields["WARC-Record-ID"] not in types_by_id
            types_by_id[fields["WARC-Record-ID"]] = fields["WARC-Type"]
            references += filter(None, [fields.get("WARC-Refers-To")])
    assert [types_by_id[reference] for reference in references] == ["response"] * 50


def test_uncommitted_archive_is_unreadable_and_retry_is_byte_identical(
    spark, many, tmp_path, limit
):
    limit("operators.joins.BROADCAST_BYTES", 0)
    shuffled_df = make_df(MANY_PAGES[::-1], PAGES_SCHEMA).repartition(5)
    write_archive(shuffled_df, str(tmp_path), FIXED_TIMESTAMP, **SMALL_FILE_OPTIONS)
    with pytest.raises(FileExistsError):
        write_archive(shuffled_df, str(tmp_path), FIXED_TIMESTAMP, **SMALL_FILE_OPTIONS)

    (commit_file,) = tmp_path.glob("_status/[0-9]*")
    commit_file.unlink()
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    write_archive(shuffled_df, str(tmp_path), FIXED_TIMESTAMP, **SMALL_FILE_OPTIONS)
    assert read_warc_files(tmp_path) == read_warc_files(many[0])
    assert rows_of(read_archive(spark, str(tmp_path)), "page_id") == [
        (n,) for n in range(300)
    ]


def test_read_fails_on_corrupted_record(spark, tmp_path):
    write_archive(
        make_df(EDGE_CASE_PAGES[:1], PAGES_SCHEMA), str(tmp_path), FIXED_TIMESTAMP
    )
    ((name, data),) = read_warc_files(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"same", b"sane"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(
        make_df([], PAGES_SCHEMA), str(tmp_path), FIXED_TIMESTAMP
    ).isEmpty()
    assert read_archive(spark, str(tmp_path)).isEmpty()
