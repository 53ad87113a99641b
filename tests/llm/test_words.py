"""Tests comparing word splitting, shingling and encoding with plain Python and the tokenizer."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import batches, tokens
from tallyhouse.llm.words import ALPHANUMERIC, build_shingle_sets, split_words
from tests.llm.corpus import plain_words, generate_text, shingle_set

TEXTS = st.lists(
    st.none() | st.text("aAbÉé ,\n\t\x0b\x1c\xa0_0日", max_size=14), max_size=8
)
FRAGMENTS = [" ", "  ", "\n", "\t", "\xa0", " ", "　", "\x85", "\x1c", "'s", "'", "a"]
FRAGMENTS += ["The", "é", "日本", "12", "!?", "<|endoftext|>", "<", "😀", "\x00"]
WHITESPACE_TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6
)


@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    vocabulary, codes, offsets = split_words(sliced, ALPHANUMERIC)
    words = [word.decode() for word in vocabulary.take(codes).to_pylist()]
    assert [words[start:end] for start, end in pairwise(offsets)] == list(
        map(plain_words, texts)
    )


@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    hashed = [
        set(hashes.tolist())
        for hashes in build_shingle_sets(pa.array(texts, pa.string()), width)
    ]
    exact = [shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


@given(st.lists(st.integers(0, 4), min_size=1).map(sorted), st.integers(1, 5))
def test_rebatching_keeps_groups_intact_and_preserves_rows(keys, batch_rows):
    table = pa.table({"key": keys, "text": ["x"] * len(keys)})
    rebatched = batches.rebatch_by_group(table.to_batches(batch_rows), "key")
    keys_per_batch = [batch["key"].to_pylist() for batch in rebatched]
    assert all(keys_per_batch) and sum(keys_per_batch, []) == keys
    assert [
        key for batch_keys in keys_per_batch for key, _ in groupby(batch_keys)
    ] == sorted(set(keys))


@pytest.mark.parametrize("special_strings", [False, True])
def test_caching_encoder_matches_full_text_encoding(
    spark, tokenizer, monkeypatch, special_strings
):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 3000)
    encoder = tokens.CachingEncoder(
        tokens.broadcast_tokenizer(spark, tokenizer), special_strings
    )
    tokenizer.encode_special_tokens = not special_strings

    @given(WHITESPACE_TEXTS)
    def assert_matches_tokenizer(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected

    assert_matches_tokenizer()


def test_non_byte_level_tokenizer_falls_back_to_full_text_encoding(spark, monkeypatch):
    monkeypatch.setattr(tokens, "DEFAULT_VOCABULARY", "word_bpe_49k.json")
    tokenizer = tokens.load_tokenizer()
    texts = [f" One  {generate_text(300, 1)}", "", " Two\nwords"]
    token_ids, offsets = tokens.CachingEncoder(
        tokens.broadcast_tokenizer(spark, tokenizer)
    ).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_tokens.tolist() for text_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected
