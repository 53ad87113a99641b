"""Tests for sequence packing, compared with an item-by-item reference implementation."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.bins import pack_histogram
from tallyhouse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.samples import make_df, rows_of


def compute_reference_loads(lengths: list[int], capacity: int) -> list[int]:
    descending = sorted(lengths, reverse=True)
    large = [length for length in descending if 3 * length > capacity]
    loads = []
    small = descending[len(large) :]
    while large:
        loads.append(large.pop(0))
        if best_fit := next(
            (length for length in large if loads[-1] + length <= capacity), None
        ):
            large.remove(best_fit)
            loads[-1] += best_fit
    for length in small:
        best_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_load)] += length
    return sorted(loads)


def validate_and_get_loads(packed_df) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@given(st.lists(st.integers(1, 30), max_size=80), st.integers(30, 33))
def test_pack_histogram_matches_reference(lengths, capacity):
    bin_groups = pack_histogram(Counter(lengths), capacity)
    bins = [group for group in bin_groups for _ in range(group.count)]
    bin_contents = [
        [length for length, count in group.contents for _ in range(count)]
        for group in bins
    ]
    assert sorted(sum(bin_contents, [])) == sorted(lengths)
    assert sorted(map(sum, bin_contents)) == compute_reference_loads(lengths, capacity)


def test_packing_is_independent_of_partitioning_with_skewed_lengths():
    rng = random.Random(0)
    lengths = [
        rng.choice([7, rng.randint(1, 64), rng.randint(1, 30)]) for _ in range(1500)
    ]
    pieces_df = with_conflicting_columns(
        make_df(list(enumerate(lengths)), "doc_id long, length long")
    )
    packed_df = pack_pieces(pieces_df.withColumnRenamed("n", "offset"), 64)
    assert validate_and_get_loads(packed_df) == compute_reference_loads(lengths, 64)
    assert rows_of(pack_pieces(pieces_df.drop("n").repartition(7), 64)) == rows_of(
        packed_df
    )


def test_edge_case_documents_split_only_above_capacity_and_round_trip(tokenizer):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(20_000, 0),
        "x<|endoftext|>",
        "é",
    ]
    doc_ids = [*range(7), None]
    docs_df = with_conflicting_columns(documents([*texts, texts[2]], [*doc_ids, 2]))
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, tokenizer, end_id=2, capacity=64), 64
    )
    assert max(validate_and_get_loads(packed_df)) == 64
    assert rows_of(
        packed_df.filter("doc_id < 5"), "doc_id", "piece", "start", "length"
    ) == [
        *[(0, 0, 0, 1), (1, 0, 0, 1), (2, 0, 0, 64), (2, 0, 0, 64)],
        *[(3, 0, 0, 1), (3, 1, 1, 64), (4, 0, 0, 64), (4, 1, 64, 64)],
    ]

    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df).collect():
        tokens = np.frombuffer(sequence.token_ids, "<u4").tolist()
        for offset, length, doc_id, piece in sequence.segments:
            pieces_by_doc[doc_id][piece] = tokens[offset : offset + length]
    for doc_id, text in zip(doc_ids, texts):
        reassembled = [
            token
            for _, piece_tokens in sorted(pieces_by_doc[doc_id].items())
            for token in piece_tokens
        ]
        assert reassembled == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]


def test_empty_input_produces_no_pieces(tokenizer):
    assert pack_pieces(tokenize_and_split(documents([]), tokenizer, end_id=2)).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 1024"):
        pack_pieces(make_df([(length,)], "length long"))
