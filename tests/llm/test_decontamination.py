"""Tests for benchmark decontamination on synthetic data, against a brute-force n-gram search."""

import random
from itertools import groupby

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.wu_manber import WuManberMatcher
from tests.llm.corpus import (
    documents,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_df, get_physical_plan, rows_of

BENCHMARK_SCHEMA = "item_id long, text string"


def find_contamination_brute_force(
    text: str | None, items: list[tuple], window_words: int
) -> tuple:
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        ngram_size = min(len(item_words), window_words)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    runs = (
        list(run)
        for is_match, run in groupby(range(len(words)), matched_positions.__contains__)
        if is_match
    )
    spans = [(run[0], run[-1] + 1) for run in runs]
    return (
        len(words),
        len(matched_positions),
        spans,
        sorted(map(str, matched_ids - {None})),
    )


def collect_contamination(docs_df, items, **options):
    result_df = find_contamination(docs_df, make_df(items, BENCHMARK_SCHEMA), **options)
    rows = rows_of(result_df, "doc_id", "contamination")
    return [
        (num_words, num_matched, list(map(tuple, spans)), item_ids)
        for _, (num_words, num_matched, spans, item_ids) in rows
    ]


@given(st.integers(1, 12), st.integers(2, 6), st.integers(0, 900), st.integers(0, 99))
def test_matcher_finds_all_occurrences(pattern_length, vocab_size, num_words, seed):
    rng = np.random.default_rng(seed)
    source = rng.integers(1, vocab_size, num_words + pattern_length, np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(source, pattern_length)
    patterns = np.unique(rng.choice(windows, 20), axis=0)
    words = source[:num_words]
    matches = [
        pair
        for batch in WuManberMatcher(patterns).search(words)
        for pair in zip(*batch)
    ]
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    ngrams = (tuple(words[i : i + pattern_length]) for i in range(num_words))
    assert sorted(matches) == [
        (i, pattern_ids[ngram])
        for i, ngram in enumerate(ngrams)
        if ngram in pattern_ids
    ]


def test_matcher_skips_most_positions_in_unrelated_text():
    rng = np.random.default_rng(0)
    matcher = WuManberMatcher(rng.integers(1, 999, (500, 10), np.uint32))
    assert np.median(matcher.shifts) == 8
    assert len(matcher.stops(rng.integers(1, 999, 100_000, np.uint32))) < 200


def test_matches_brute_force_with_multiple_search_tables(limit):
    limit("llm.decontamination.TABLE_TEXT_BYTES", 100)
    limit("llm.batches.SLICE_BYTES", 500)
    rng = random.Random(0)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choices(["a ", "A,", "b\n", "é-", "É ", "c_", "1. "], k=num_words)
        )

    items = [(i % 25, make_text(rng.choice([0, 3, 4, 5, 9]))) for i in range(30)]
    texts = [make_text(rng.randint(0, 60)) for _ in range(200)]
    expected = [find_contamination_brute_force(text, items, 4) for text in texts]
    assert collect_contamination(documents(texts), items, window_words=4) == expected


def test_handles_edge_case_documents_and_benchmark_items():
    item_text = generate_text(12, 1)
    words = generate_text(12, 1).split()
    items = [
        (10, item_text),
        (9, item_text),
        (9, item_text),
        (None, "Secret"),
        (3, None),
        (4, " ... "),
    ]
    halves = [" ".join(words[:6]), " ".join(words[6:])]
    short_prefix = " ".join(words[:9])
    long_text = f"{generate_text(300_000, 2)} {item_text.upper()}"
    texts = [
        None,
        "",
        *halves,
        short_prefix,
        "a SECRET!",
        long_text,
        item_text,
        item_text,
    ]
    docs_df = with_conflicting_columns(documents(texts, [None, *range(7), 6])).coalesce(
        1
    )
    actual = collect_contamination(docs_df, items)
    assert actual == [find_contamination_brute_force(text, items, 10) for text in texts]
    assert actual[-1] == (12, 12, [(0, 12)], ["10", "9"])

    clean_df = drop_contaminated(docs_df, make_df(items, BENCHMARK_SCHEMA))
    assert rows_of(clean_df) == rows_of(docs_df)[:5]
    assert get_physical_plan(clean_df).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)


def test_empty_tables():
    assert collect_contamination(documents(["two words"]), []) == [(2, 0, [], [])]
    assert collect_contamination(documents([]), [(1, "word")]) == []
