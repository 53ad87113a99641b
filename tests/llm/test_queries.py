"""Tests for corpus queries on the sample tables, compared with brute-force SQL or plain Python."""

import base64
import hashlib
import math
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tests.samples import rows_of


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    values = pq.read_table(f"{data_dir}/{name}.parquet").select(columns).to_pydict()
    return sorted(zip(*values.values()))


@pytest.mark.parametrize(
    "name",
    [
        "nearest_embeddings",
        "benchmark_overlap",
        "boilerplate_removal",
        "near_duplicates",
    ],
)
def test_query_matches_equivalent_sql(spark, sample_archive, name):
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{sample_archive}/{view}.parquet'"
            )
        expected = connection.sql(queries.load_equivalent_sql(name)).to_arrow_table()
    actual = getattr(queries, name)(spark, sample_archive).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_keys = [(column, "ascending") for column in actual.column_names[:2]]
    for actual_col, expected_col in zip(
        actual.sort_by(sort_keys).columns, expected.sort_by(sort_keys).columns
    ):
        values = expected_col.to_pylist()
        is_exact = expected_col.type != "double"
        assert actual_col.to_pylist() == (
            values if is_exact else pytest.approx(values, rel=1e-12)
        )


def test_archived_pages_returns_size_and_digest_for_every_page(spark, sample_archive):
    payloads = [
        (page_id, html.encode())
        for page_id, html in table(sample_archive, "pages", "page_id", "html")
    ]
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads
    ]
    actual_df = queries.archived_pages(spark, sample_archive)
    assert rows_of(actual_df, "page_id", "payload_bytes", "payload_digest") == expected


def test_detects_license_notices_without_false_positives(spark, sample_archive):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    detected = dict(
        rows_of(
            queries.document_licenses(spark, sample_archive), "doc_id", "license_ids"
        )
    )
    assert set(detected.values()) >= set(notices)
    for doc_id, text in table(sample_archive, "documents", "doc_id", "text"):
        assert {name for name, notice in notices.items() if notice in text} <= {
            *detected[doc_id].split(",")
        }
        assert not detected[doc_id] or re.search("(?i)licens|rights", text)


def test_pieces_have_correct_checksums_and_pack_efficiently(
    spark, sample_archive, tokenizer
):
    expected = []
    for doc_id, text in table(sample_archive, "documents", "doc_id", "text"):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for piece, stop in enumerate(
            range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        ):
            piece_tokens = token_ids[max(stop - 1024, 0) : stop]
            checksum = zlib.crc32(
                b"".join(token.to_bytes(4, "little") for token in piece_tokens)
            )
            expected.append(
                (doc_id, piece, stop - len(piece_tokens), len(piece_tokens), checksum)
            )
    actual = rows_of(queries.packed_documents(spark, sample_archive))
    assert [row[:5] for row in actual] == expected
    assert len({row[5] for row in actual}) <= 1.03 * math.ceil(
        sum(row[3] for row in actual) / 1024
    )


def test_detected_languages_match_document_labels_and_page_declarations(
    spark, sample_archive
):
    labels = dict(table(sample_archive, "documents", "doc_id", "lang"))
    predictions = queries.corpus_languages(spark, sample_archive).collect()
    assert len(predictions) == len(labels) + len(
        table(sample_archive, "pages", "page_id")
    )
    is_correct = [
        row.kept and row.language == labels.get(row.doc_id, row.declared)
        for row in predictions
    ]
    assert sum(is_correct) > 0.98 * len(predictions)
