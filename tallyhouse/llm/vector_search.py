"""Nearest-neighbour search by cosine similarity, using a block matrix join over int8 vectors.

Each pair of query and corpus blocks is processed in one task. Dot products of quantised vectors
give lower and upper bounds on each similarity. Only pairs whose upper bound reaches the query's
k-th best score are rescored in double precision, so results match a brute-force search.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, size, xxhash64

from tallyhouse.functions.columns import quoted

# Vector components per block, and the tile dimensions used to multiply two blocks.
BLOCK_VALUES = 1 << 21
TILE_QUERIES = 512
TILE_CANDIDATES = 2048
RESCORE_BATCH_VALUES = 1 << 20

QUANTISATION_LEVELS = 127
ROUNDING_TOLERANCE = 1e-5

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
RANKED_SCHEMA = MATCH_SCHEMA.insert(1, pa.field("rank", pa.int32()))


class Block(NamedTuple):
    """Vectors and their int8 codes. ``codes * steps`` is within ``errors`` of the unit vector."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    def tiles(self, tile_size: int) -> Iterator["Block"]:
        for start in range(0, len(self.ids), tile_size):
            yield Block(*(column[start : start + tile_size] for column in self))


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = True,
) -> DataFrame:
    """Return each query's top ``k`` cosine matches as ``query_id, rank, vec_id, score``.

    Ties are broken by ascending ``vec_id``. Rows are skipped if the id is null, or if the vector is
    null, empty, all zeros, or contains a null or non-finite value. Only vectors of the same
    dimension are compared. Queries are deduplicated by id, keeping the greatest vector; duplicate
    corpus rows are matched separately. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")

    def select_vectors(df: DataFrame) -> DataFrame:
        exprs = (
            f"BIGINT({quoted(id_column)}) AS id",
            f"{quoted(vector_column)} AS vector",
        )
        return df.selectExpr(*exprs).filter("id IS NOT NULL AND size(vector) > 0")

    query_vectors = select_vectors(queries)
    corpus_vectors = select_vectors(corpus)
    num_query_blocks = _compute_num_blocks(query_vectors)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_corpus_blocks = max(
        _compute_num_blocks(corpus_vectors), math.ceil(parallelism / num_query_blocks)
    )
    query_vectors = query_vectors.groupBy("id").agg(F.max("vector").alias("vector"))
    block_ids = pmod(xxhash64("id"), lit(num_query_blocks)), pmod(
        xxhash64("id"), lit(num_corpus_blocks)
    )

    def search_block_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        matches = _search_block(quantise(left), quantise(right), k, exclude_own_id)
        return pa.Table.from_pylist(list(matches), MATCH_SCHEMA)

    cogrouped = _group_by_block(
        query_vectors, block_ids[0], _explode_block_ids(num_corpus_blocks)
    ).cogroup(
        _group_by_block(
            corpus_vectors, _explode_block_ids(num_query_blocks), block_ids[1]
        )
    )
    return _merge_top_k(
        cogrouped.applyInArrow(
            search_block_pair, "query_id long, vec_id long, score double"
        ),
        k,
    )


def quantise(table: pa.Table) -> Block:
    """Quantise ``id, vector`` rows to int8, dropping invalid vectors. Dimensions must match."""
    values = table["vector"].combine_chunks().flatten().cast(pa.float64())
    dim = len(values) // len(table) if len(table) else 1
    vectors = values.to_numpy(zero_copy_only=False).reshape(-1, dim)
    max_abs = np.abs(vectors).max(axis=1)
    is_valid = np.isfinite(max_abs) & (max_abs > 0)
    # Power-of-two scaling preserves the cosine exactly and avoids over/underflow when squaring.
    max_abs, exponents = np.frexp(max_abs[is_valid])
    vectors = np.ldexp(vectors[is_valid], -exponents[:, None])
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    codes = np.rint(vectors * (QUANTISATION_LEVELS / max_abs)[:, None]).astype(np.int8)
    steps = max_abs / QUANTISATION_LEVELS / norms
    errors = np.linalg.norm(vectors / norms[:, None] - codes * steps[:, None], axis=1)
    ids = table["id"].to_numpy()[is_valid]
    return Block(
        ids, vectors, norms, codes, steps.astype(np.float32), errors.astype(np.float32)
    )


def compute_cosine_bounds(
    queries: Block, candidates: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Compute lower and upper bounds on pairwise cosine similarity from the int8 codes.

    For unit vectors with errors ``a`` and ``b``, the dot product error is at most ``a + b + ab``.
    """
    # BLAS has no int8 matrix multiplication, but floats represent these integer sums exactly.
    dtype = (
        np.float32
        if QUANTISATION_LEVELS**2 * queries.codes.shape[1] < 2**24
        else np.float64
    )
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates = products * np.outer(queries.steps, candidates.steps)
    max_error = np.outer(1 + queries.errors, 1 + candidates.errors) - (
        1 - ROUNDING_TOLERANCE
    )
    return estimates - max_error, estimates + max_error


def _compute_num_blocks(vectors: DataFrame) -> int:
    return math.ceil(
        (vectors.agg(F.sum(size("vector"))).first()[0] or 1) / BLOCK_VALUES
    )


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))


def _group_by_block(vectors: DataFrame, query_block: Column, corpus_block: Column):
    keys = (
        query_block.alias("row"),
        corpus_block.alias("column"),
        size("vector").alias("width"),
    )
    return vectors.select("*", *keys).groupBy("row", "column", "width")


def _search_block(
    queries: Block, corpus: Block, k: int, exclude_own_id: bool
) -> Iterator[dict]:
    for query_tile in queries.tiles(TILE_QUERIES):
        # One min-heap per query, with the worst match at the root: lowest score, then highest id.
        heaps = [[] for _ in query_tile.ids]
        for corpus_tile in corpus.tiles(TILE_CANDIDATES):
            thresholds = np.array(
                [heap[0][0] if len(heap) == k else -2 for heap in heaps]
            )
            rows, columns = _prune_candidates(
                query_tile, corpus_tile, thresholds, k, exclude_own_id
            )
            scores, ids = (
                _compute_exact_cosines(query_tile, corpus_tile, rows, columns),
                corpus_tile.ids[columns],
            )
            order = np.lexsort((ids, -scores, rows))
            top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
            for row, score, vec_id in zip(
                *(array[top_k].tolist() for array in (rows, scores, ids))
            ):
                push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
                push(heaps[row], (score, -vec_id))
        for query_id, heap in zip(query_tile.ids.tolist(), heaps):
            yield from (
                {"query_id": query_id, "vec_id": -neg_id, "score": s}
                for s, neg_id in heap
            )


def _prune_candidates(
    queries: Block,
    candidates: Block,
    thresholds: np.ndarray,
    k: int,
    exclude_own_id: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a tile's pairs that could still be in the top k, ordered by query."""
    lower, upper = compute_cosine_bounds(queries, candidates)
    if exclude_own_id:
        is_self_match = queries.ids[:, None] == candidates.ids
        lower[is_self_match] = upper[is_self_match] = -np.inf
    if lower.shape[1] >= k:
        thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
    return np.nonzero(upper >= thresholds[:, None])


def _compute_exact_cosines(
    queries: Block, candidates: Block, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute each pair's cosine separately so identical vectors tie regardless of position."""
    dots = np.empty(len(rows))
    batch_size = max(1, RESCORE_BATCH_VALUES // queries.vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        dots[batch] = (
            queries.vectors[rows[batch]] * candidates.vectors[columns[batch]]
        ).sum(axis=1)
    return dots / (queries.norms[rows] * candidates.norms[columns])


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-block matches into each query's global top ``k`` using a bounded heap."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        ranked = []
        for _, query_matches in groupby(rows, itemgetter("query_id")):
            top_k = heapq.nsmallest(
                k, query_matches, key=lambda row: (-row["score"], row["vec_id"])
            )
            ranked += (row | {"rank": rank} for rank, row in enumerate(top_k, 1))
            if len(ranked) >= TILE_CANDIDATES:
                yield pa.RecordBatch.from_pylist(ranked, RANKED_SCHEMA)
                ranked = []
        yield pa.RecordBatch.from_pylist(ranked, RANKED_SCHEMA)

    by_query = matches.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        merge_partition, "query_id long, rank int, vec_id long, score double"
    )
