"""Tests for per-document token counts in synthetic token files, compared with a sequential scan."""

import numpy as np
import pytest

from tallyhouse.llm.token_files import count_tokens, write_token_files
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.samples import rows_of

EOS_TOKEN_ID = 50256


def scan_sequentially(file_name: str, token_ids: list[int]) -> list[tuple]:
    rows, start = [], 0
    for offset, token in enumerate([*token_ids, None]):
        if token == EOS_TOKEN_ID or (token is None and start < offset):
            rows.append(
                (file_name, len(rows), start, offset - start, token == EOS_TOKEN_ID)
            )
            start = offset + 1
    return rows


@pytest.mark.parametrize("dtype, block_tokens", [("<u2", 1), ("<u2", 7), ("<u4", 1000)])
def test_token_counts_are_independent_of_block_size(
    spark, tmp_path, dtype, block_tokens
):
    files = {
        "adjacent.bin": [EOS_TOKEN_ID, EOS_TOKEN_ID, 5, EOS_TOKEN_ID, EOS_TOKEN_ID],
        "empty.bin": [],
        "endless + 100%.bin": [1] * 30,
        "long.bin": [2] * 40 + [EOS_TOKEN_ID] + [3] * 6 + [EOS_TOKEN_ID] + [4] * 15,
        "random.bin": np.random.default_rng(0)
        .choice([EOS_TOKEN_ID, 80, 196, 9], 100)
        .tolist(),
    }
    for name, token_ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(token_ids, dtype).tobytes() + b"\x50" * ("long" in name)
        )
    (tmp_path / "notes.txt").write_text("no tokens")
    counts_df = count_tokens(
        spark, str(tmp_path), EOS_TOKEN_ID, dtype, block_tokens=block_tokens
    )
    assert rows_of(counts_df) == [
        row for file in files.items() for row in scan_sequentially(*file)
    ]


def test_edge_case_documents_round_trip(spark, tmp_path, tokenizer):
    texts = [
        None,
        "",
        "a <|endoftext|> b",
        generate_text(100_000, 0),
        "twice",
        "twice",
        "é 日本",
    ]
    doc_ids = [0, 1, 2, 3, 4, 4, None]
    docs_df = with_conflicting_columns(documents(texts, doc_ids)).repartition(3)
    positions_df = write_token_files(docs_df, str(tmp_path), tokenizer, EOS_TOKEN_ID)
    counts_df = count_tokens(spark, str(tmp_path), EOS_TOKEN_ID, block_tokens=50_000)
    actual = []
    for row in counts_df.join(positions_df, ["file", "position"], "full").collect():
        token_ids = np.fromfile(tmp_path / row.file, "<u2")[
            row.start : row.start + row.n_tokens
        ]
        actual.append((row.doc_id, tokenizer.decode(token_ids.tolist())))
    assert sorted(actual, key=repr) == sorted(
        zip(doc_ids, (text or "" for text in texts)), key=repr
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), tokenizer, EOS_TOKEN_ID)


def test_rejects_separator_token_that_can_appear_in_text(tmp_path, tokenizer):
    with pytest.raises(Exception, match="cannot separate"):
        write_token_files(
            documents(["#"]), str(tmp_path), tokenizer, tokenizer.token_to_id("#")
        )
    assert not list(tmp_path.glob("tokens*"))


def test_empty_input_produces_no_files_or_rows(spark, tmp_path, tokenizer):
    assert write_token_files(
        documents([]), str(tmp_path), tokenizer, EOS_TOKEN_ID
    ).isEmpty()
    assert count_tokens(spark, str(tmp_path), EOS_TOKEN_ID).isEmpty()
