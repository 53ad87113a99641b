"""Pipeline tests on a synthetic corpus with a targeted case for each stage and edge-case rows."""

import pytest

import corpus_pipeline
from tallyhouse.sources.scratch import stored
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_df, rows_of

FOOTER = generate_text(8, 100)
ITEM = generate_text(15, 101)
STORY = generate_text(300, 102)

ROWS = [
    *((n, f"{generate_text(60, n)}\n{FOOTER}", "xa", f"site{n}", 0) for n in range(12)),
    (20, "это совсем другой язык", None, "site0", 0),
    (21, None, None, None, None),
    (22, "", "xa", "site0", 0),
    (23, FOOTER, "xa", "site0", 0),
    (30, STORY, "xa", "site1", 0),
    (31, STORY, "xa", "site2", 0),
    (32, replace_random_words(STORY, 2, 0), "xa", "site3", 0),
    (40, f"{generate_text(50, 40)} {ITEM}", "xa", "site4", 0),
    (50, generate_text(40, 50), None, None, None),
    (50, generate_text(40, 50), None, None, None),
    (60, generate_text(100_000, 60), "xa", "site5", 0),
    (None, generate_text(40, 70), "xa", "site6", 0),
]
DROPPED_IDS_BY_STAGE = {
    "language_id": [20, 21, 22],
    "line_dedup": [23],
    "near_dedup": [31, 32, 50],
    "decontamination": [40],
}


def write_corpus(
    corpus_dir, document_rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    make_df(document_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(benchmark_rows, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), ROWS, [(1, ITEM)])
    stage_dfs = [with_conflicting_columns(make_df(ROWS, DOCUMENTS_SCHEMA))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], corpus_dir)))
    return stage_dfs


@pytest.mark.parametrize("number, name", list(enumerate(DROPPED_IDS_BY_STAGE)))
def test_stage_drops_only_expected_rows_and_preserves_schema(results, number, name):
    input_df, output_df = results[number : number + 2]
    expected_ids = rows_of(input_df, "doc_id")
    for doc_id in DROPPED_IDS_BY_STAGE[name]:
        expected_ids.remove((doc_id,))
    assert corpus_pipeline.STAGES[number][0] == name
    assert (
        rows_of(output_df, "doc_id") == expected_ids
        and output_df.dtypes == input_df.dtypes
    )


def test_packs_cleaned_text_of_retained_documents(results, tokenizer):
    cleaned_df, packed_df = results[-2:]
    expected = {n: generate_text(60, n) for n in range(12)} | {
        n: text for n, text, *_ in ROWS[-3:]
    }
    expected[30] = STORY
    assert {row.doc_id: (row.text, row.n_chars) for row in cleaned_df.collect()} == {
        n: (text, len(text)) for n, text in expected.items()
    }
    token_counts = {
        n: len(tokenizer.encode(text).ids) + 1 for n, text in expected.items()
    }
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == token_counts


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert packed_df.isEmpty() and {"doc_id", "token_ids", "sequence_id"} <= set(
        packed_df.columns
    )
