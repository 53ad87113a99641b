"""Tests for nearest-neighbour search on random vectors, compared with brute force."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import vector_search
from tallyhouse.llm.vector_search import (
    compute_cosine_bounds,
    find_nearest_neighbours,
    quantise,
)
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df, get_physical_plan, rows_of

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_quantised_block(vectors: np.ndarray):
    return quantise(pa.table({"id": np.arange(len(vectors)), "vector": list(vectors)}))


@pytest.mark.parametrize("width", [1, 3, 64, 1500])
def test_bounds_contain_exact_cosine_similarity(width):
    vectors = np.random.default_rng(width).standard_t(2, (200, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lower, upper = compute_cosine_bounds(
        make_quantised_block(vectors), make_quantised_block(vectors)
    )
    assert (lower <= unit_vectors @ unit_vectors.T).all() and (
        unit_vectors @ unit_vectors.T <= upper
    ).all()


def test_bounds_prune_most_candidate_pairs():
    block = make_quantised_block(np.random.default_rng(0).normal(size=(2000, 64)))
    rows, _ = vector_search._prune_candidates(block, block, np.full(2000, -2), 5, True)
    assert 5 * 2000 <= len(rows) < 15 * 2000


def test_search_across_blocks_and_tiles_matches_brute_force(limit):
    for name, size in {
        "BLOCK_VALUES": 400,
        "TILE_QUERIES": 7,
        "TILE_CANDIDATES": 16,
    }.items():
        limit(f"llm.vector_search.{name}", size)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(450, 8))
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + rng.normal(scale=1e-4, size=(50, 8))
    corpus_df = make_df(
        [(n, list(vector)) for n, vector in enumerate(vectors)], VECTORS_SCHEMA
    )
    actual_df = find_nearest_neighbours(
        corpus_df.filter("vec_id % 4 = 0"), corpus_df, k=5
    )

    norms = np.sqrt((vectors**2).sum(axis=1))
    expected = []
    for query_id in range(0, 450, 4):
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        top_k = sorted(set(range(450)) - {query_id}, key=lambda n: (-scores[n], n))[:5]
        expected += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)]
    assert rows_of(actual_df) == expected
    assert "Cartesian" not in get_physical_plan(
        actual_df
    ) and "Broadcast" not in get_physical_plan(actual_df)


def test_handles_edge_case_vectors():
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1e-300, 0.0]),
        (2, [3e300, 4e300]),
        (2, [3e300, 4e300]),
        (3, [-1.0, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    corpus_df = with_conflicting_columns(make_df(rows, VECTORS_SCHEMA))
    actual = [
        (*row[:3], round(row[3], 12))
        for row in rows_of(find_nearest_neighbours(corpus_df, corpus_df))
    ]
    assert actual == [
        *[(1, 1, 2, 0.6), (1, 2, 2, 0.6), (1, 3, 3, -1.0)],
        *[(2, 1, 1, 0.6), (2, 2, 3, -0.6)],
        *[(3, 1, 2, -0.6), (3, 2, 2, -0.6), (3, 3, 1, -1.0)],
    ]


def test_empty_input_returns_no_rows_and_self_matches_can_be_enabled():
    empty_df = make_df([], VECTORS_SCHEMA)
    single_df = make_df([(1, [2.0])], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, single_df).isEmpty()
        and find_nearest_neighbours(single_df, empty_df).isEmpty()
    )
    assert rows_of(
        find_nearest_neighbours(single_df, single_df, exclude_own_id=False)
    ) == [(1, 1, 1, 1.0)]
