"""Tests for near-duplicate detection on synthetic text, against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import near_dedup
from tallyhouse.llm.minhash import (
    CirculantMinHash,
    compute_band_keys,
    build_jaccard_adjacency,
)
from tallyhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    shingle_set,
    with_conflicting_columns,
)
from tests.samples import rows_of


def deduplicate_brute_force(texts: list[str], shingle_size: int) -> list[tuple]:
    shingle_sets, component_ids = [
        shingle_set(text, shingle_size) for text in texts
    ], list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and component_ids[i] != component_ids[j]
            and 100 * len(a & b) >= 80 * len(a | b)
        ):
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_ids[n], n == component_ids[n])
        for n in range(len(texts))
    ]


def random_hashes(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=size, dtype="u8")


def test_signature_values_are_minima_under_circular_shifts_of_one_permutation():
    hasher = CirculantMinHash(12, universe_bits=6)
    hashes = random_hashes(9, 0)
    permuted = hasher.sigma[hashes >> np.uint64(58)]
    expected = [np.roll(hasher.pi, shift)[permuted].min() for shift in range(12, 0, -1)]
    assert hasher.signatures([hashes]).tolist() == [expected]


@pytest.mark.parametrize("size", [10, 3000])
def test_band_collisions_at_threshold_are_consistent_with_independent_bands(size):
    hasher = CirculantMinHash(5 * SimilarityConfig().bands)
    unions = random_hashes((400, size), size)
    left, right = map(
        hasher.signatures, (unions[:, size // 10 :], unions[:, : -size // 10])
    )
    band_collisions = (compute_band_keys(left, 5) == compute_band_keys(right, 5)).sum(
        axis=1
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    assert band_collisions.min() > 0
    assert band_collisions.var() == pytest.approx(
        SimilarityConfig().bands * 0.8**5 * (1 - 0.8**5), rel=0.25
    )


@given(
    st.lists(st.frozensets(st.integers(0, 7)), min_size=1, max_size=9),
    st.integers(1, 100),
)
def test_adjacency_uses_exact_jaccard_similarity(sets, threshold_percent):
    adjacency = build_jaccard_adjacency(
        [np.array(sorted(hashes), "u8") for hashes in sets], threshold_percent
    )
    assert adjacency.tolist() == [
        [bool(a) and 100 * len(a & b) >= threshold_percent * len(a | b) for b in sets]
        for a in sets
    ]


@pytest.mark.parametrize("width, texts_per_block", [(2, 6), (5, 512)])
def test_groups_match_brute_force(limit, width, texts_per_block):
    limit("llm.near_dedup.BLOCK_BYTES", texts_per_block * near_dedup.MIN_TEXT_BYTES)
    rng = random.Random(width)
    shared_prefix = generate_text(80, 1)
    edit_chain = [generate_text(200, 2)]
    for step in range(30):
        edit_chain.append(replace_random_words(edit_chain[-1], 16 // width, step))
    texts = [
        replace_random_words(generate_text(150, 0), rng.randint(0, 24 // width), n)
        for n in range(100, 220)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng.randint(5, 40), n)}"
        for n in range(300, 360)
    ]
    texts += [
        *edit_chain,
        *(generate_text(rng.randint(1, 90), n) for n in range(400, 440)),
    ]
    texts += [
        "a b c d e f",
        "A  b\tc\nd e",
        "a b c d",
        "one",
        "ONE ",
        "one one",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(texts), SimilarityConfig(shingle_words=width)
    )
    assert rows_of(groups_df) == deduplicate_brute_force(texts, width)


def test_verification_scales_linearly_for_large_near_duplicate_group(
    limit, monkeypatch
):
    limit("llm.near_dedup.BLOCK_BYTES", 50 * near_dedup.MIN_TEXT_BYTES)
    original_verify = near_dedup._verify
    tile_sizes = []

    def verify_spy(assignments_df, *args):
        tile_sizes.extend(
            size for _, size in assignments_df.groupBy("tile").count().collect()
        )
        return original_verify(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    near_duplicates_df = documents(
        [replace_random_words(generate_text(200, 0), 1, seed) for seed in range(2000)]
    )
    assert (
        rows_of(find_near_duplicate_groups(near_duplicates_df), "component_id")
        == [(0,)] * 2000
    )
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 2 * 2000


class TestEdgeCases:
    LONG = generate_text(300_000, 0)
    ROWS = [
        *[(None, "same"), (None, "same"), (-(2**63), "same"), (1, "SAME"), (1, "SAME")],
        *[(2, None), (3, None), (4, ""), (5, " \n"), (6, "twice"), (6, "twice")],
        *[
            (7, LONG),
            (8, f"{LONG} more"),
            (8, "unrelated"),
            (9, f"{LONG[:9000]} {generate_text(900, 1)}"),
        ],
    ]

    def docs(self):
        ids, texts = map(list, zip(*self.ROWS))
        return with_conflicting_columns(documents(texts, ids))

    def test_assigns_expected_component_ids(self):
        min_id = -(2**63)
        component_ids = [
            None,
            None,
            min_id,
            min_id,
            min_id,
            2,
            3,
            4,
            5,
            6,
            6,
            7,
            7,
            7,
            9,
        ]
        expected = [
            (doc_id, component_id, doc_id == component_id)
            for (doc_id, _), component_id in zip(self.ROWS, component_ids)
        ]
        groups_df = find_near_duplicate_groups(self.docs())
        assert rows_of(groups_df, "doc_id", "component_id", "kept") == expected

    def test_keeps_one_row_per_group_and_preserves_columns(self):
        deduplicated_df = drop_near_duplicates(self.docs())
        assert deduplicated_df.columns == self.docs().columns
        expected_ids = [None, None, -(2**63), 2, 3, 4, 5, 6, 7, 9]
        assert rows_of(deduplicated_df, "doc_id", "node") == [
            (doc_id, "node") for doc_id in expected_ids
        ]

    def test_empty_input_returns_no_rows(self):
        assert find_near_duplicate_groups(documents([])).isEmpty()
