"""K-nearest-neighbour search by cosine similarity, without an all-pairs comparison.

A k-d tree built from a sample partitions the unit vectors into blocks of bounded size. An item's
k-th best match within its own block sets a similarity threshold, and only the blocks whose bounding
box is close enough to contain a better match are searched. No other pruning is applied.
"""

import itertools
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_k_rows_per_group, top_k_groups
from tallyhouse.sources.scratch import pin

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BLOCK_SIZE = 1000
TREE_SAMPLE_SIZE = 200_000
MAX_TREE_DIMENSIONS = 32
MAX_TREE_DEPTH = 64

_VECTOR_COLUMNS = ["features", "weights"]


def find_nearest_by_cosine(
    weights_df: DataFrame,
    k: int,
    tolerance: float = 0.0,
    block_items: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Return each ``item``'s ``k`` nearest other items as ``position``, ``peer``, ``similarity``.

    ``weights_df`` has three columns (item, feature, positive weight) and one row per item and
    feature. Similarities are exact, and no omitted item exceeds the k-th peer's similarity by more
    than ``tolerance``. On dense data, a positive tolerance ends most searches in the first block.
    """
    vectors_df = pin(_build_unit_vectors(weights_df.toDF("item", "feature", "weight")))
    # Search only k + 1 of each set of identical vectors; they serve as peers for the rest.
    representatives_df = pin(
        top_k_rows_per_group(vectors_df, _VECTOR_COLUMNS, ["item"], k + 1)
        .groupBy(*_VECTOR_COLUMNS)
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    duplicate_matches_df = (
        lookup_join(
            vectors_df, representatives_df.filter(size("items") > k), _VECTOR_COLUMNS
        )
        .filter(F.col("item") > array_max("items"))
        .select("item", explode(F.slice("items", 1, k)), lit(1.0))
    )
    queries_df = representatives_df.select(
        explode("items").alias("item"), *_VECTOR_COLUMNS
    )
    matches_df = _find_candidates(queries_df, k, tolerance, block_items).union(
        duplicate_matches_df
    )
    nearest_df = top_k_rows_per_group(
        matches_df, ["item"], [desc("similarity"), "peer"], k
    )
    return nearest_df.select("item", "position", "peer", "similarity")


def _build_unit_vectors(weights_df: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double").alias("weight")
    pairs = sort_array(
        collect_list(struct(xxhash64("feature").alias("feature"), weight))
    )
    items_df = weights_df.groupBy("item").agg(
        pairs.alias("pairs"), F.max(weight).alias("greatest")
    )
    # Scale by the maximum weight first so proportional vectors become bitwise identical.
    scaled_df = items_df.selectExpr(
        "*", "transform(pairs.weight, w -> w / greatest) AS scaled"
    )
    return scaled_df.selectExpr(
        "item",
        "pairs.feature AS features",
        "aggregate(scaled, 0D, (sum, w) -> sum + w * w,"
        " sum -> transform(scaled, w -> w / sqrt(sum))) AS weights",
    )


def _find_candidates(
    vectors_df: DataFrame, k: int, tolerance: float, block_items: int
) -> DataFrame:
    """Return each item's top k candidate matches from every block it has to search."""
    search = _BlockSearch(
        *_build_tree_from_sample(vectors_df, block_items), k, tolerance, block_items
    )
    item_type = vectors_df.schema["item"].dataType.simpleString()
    vector_type = vectors_df.schema.simpleString()

    assigned_df = vectors_df.mapInArrow(
        search.place, f"member {vector_type}, first bigint, count bigint"
    )
    block_id = expr("first + pmod(xxhash64(member.item), count) AS block")
    blocks_df = pin(
        assigned_df.groupBy(block_id).agg(collect_list("member").alias("members"))
    )
    # Block IDs follow tree order, so blocks in a range partition share most of their target blocks.
    queries_df = blocks_df.repartitionByRange("block").mapInArrow(
        search.plan_visits,
        f"block bigint, visitors array<{vector_type}>, bars array<double>",
    )
    joined_df = lookup_join(queries_df, blocks_df, ["block"]).drop("block")
    return joined_df.mapInArrow(
        search.match, f"item {item_type}, peer {item_type}, similarity double"
    )


@dataclass(frozen=True)
class _BlockSearch:
    """Executor-side search steps, each a ``mapInArrow`` function over Arrow batches."""

    axes: np.ndarray
    tree: "_Region"
    k: int
    tolerance: float
    block_items: int

    def place(self, batches):
        """Tag each vector with its leaf's ``first`` block ID and block ``count``."""
        for batch in batches:
            vectors = batch.to_struct_array()
            first_block, block_count = np.zeros((2, len(vectors)), dtype=np.int64)
            for leaf, indices in self.tree.holding(
                _project_onto_axes(vectors, self.axes), np.arange(len(vectors))
            ):
                first_block[indices], block_count[indices] = leaf.blocks.start, len(
                    leaf.blocks
                )
            yield pa.record_batch(
                {"member": vectors, "first": first_block, "count": block_count}
            )

    def plan_visits(self, batches):
        """Route query vectors, in chunks, to their own block and all blocks in their radius."""
        for batch in batches:
            members = batch["members"].flatten()
            all_indices = np.arange(len(members))
            thresholds = np.concatenate(
                [self._bars(block.values) for block in batch["members"]]
            )
            end_offsets = np.cumsum(batch["members"].value_lengths())
            queries_by_block = dict(
                zip(batch["block"].to_pylist(), np.split(all_indices, end_offsets))
            )

            # For unit vectors, squared distance = 2 - 2 * cosine similarity.
            squared_radii = 2 - 2 * (thresholds + self.tolerance)
            for leaf, nearby in self.tree.near(
                _project_onto_axes(members, self.axes), all_indices, squared_radii
            ):
                for block in leaf.blocks:
                    queries_by_block[block] = np.union1d(
                        nearby, queries_by_block.get(block, nearby[:0])
                    )

            for block, indices in queries_by_block.items():
                offsets = [*range(0, len(indices), self.block_items), len(indices)]
                chunks = (
                    pa.ListArray.from_arrays(offsets, array.take(indices))
                    for array in (members, thresholds)
                )
                columns = [[block] * (len(offsets) - 1), *chunks]
                yield pa.record_batch(columns, names=["block", "visitors", "bars"])

    def match(self, batches):
        """Yield each query vector's top k matches in a block that meet its similarity threshold."""
        for batch in batches:
            for chunks in zip(*batch.columns):
                queries, thresholds, members = (chunk.values for chunk in chunks)
                similarity = _compute_cosine_similarities(queries, members)
                # The epsilon keeps the matches that set the threshold, in any summation order.
                min_similarity = np.maximum(thresholds, 0)[:, None] - 1e-12
                matched_indices = np.flatnonzero(
                    (similarity >= min_similarity).any(axis=1)
                )
                num_peers = min(self.k, len(members))
                peer_indices = np.argpartition(
                    similarity[matched_indices], -num_peers, axis=1
                )[:, -num_peers:]
                top_scores = similarity[matched_indices[:, None], peer_indices]
                row, col = np.nonzero(top_scores >= min_similarity[matched_indices])
                yield pa.record_batch(
                    {
                        "item": queries.field("item").take(matched_indices[row]),
                        "peer": members.field("item").take(peer_indices[row, col]),
                        "similarity": np.minimum(top_scores[row, col], 1.0),
                    }
                )

    def _bars(self, members: pa.StructArray) -> np.ndarray:
        if len(members) <= self.k:
            return np.full(len(members), -1.0)
        return np.partition(
            _compute_cosine_similarities(members, members), -self.k, axis=1
        )[:, -self.k].copy()


@dataclass
class _Region:
    """A k-d tree node and its bounding box, with two children (``halves``) or leaf ``blocks``."""

    low: np.ndarray
    high: np.ndarray
    axis: int = 0
    halves: tuple["_Region", ...] = ()
    blocks: range = range(0)

    def grow(
        self,
        points: np.ndarray,
        capacity: float,
        block_ids: Iterator[int],
        max_depth: int,
    ) -> None:
        """Split at the mean of the highest-variance axis, down to ``capacity`` sample points."""
        if (
            len(points) <= max(capacity, 8)
            or max_depth == 0
            or points.var(axis=0).max() < 1e-12
        ):
            leaf_block_ids = list(
                itertools.islice(block_ids, max(1, math.ceil(len(points) / capacity)))
            )
            self.blocks = range(leaf_block_ids[0], leaf_block_ids[-1] + 1)
            return
        self.axis = points.var(axis=0).argmax()
        lower = _Region(self.low, self.high.copy())
        upper = _Region(self.low.copy(), self.high)
        split_value = lower.high[self.axis] = upper.low[self.axis] = points[
            :, self.axis
        ].mean()
        in_lower = points[:, self.axis] <= split_value
        lower.grow(points[in_lower], capacity, block_ids, max_depth - 1)
        upper.grow(points[~in_lower], capacity, block_ids, max_depth - 1)
        self.halves = (lower, upper)

    def holding(self, points: np.ndarray, indices: np.ndarray):
        """Yield each leaf with the ``indices`` of the points it contains."""
        if not self.halves:
            yield self, indices
        elif len(indices):
            in_lower = points[indices, self.axis] <= self.halves[0].high[self.axis]
            yield from self.halves[0].holding(points, indices[in_lower])
            yield from self.halves[1].holding(points, indices[~in_lower])

    def near(self, points: np.ndarray, indices: np.ndarray, squared_radii: np.ndarray):
        """Yield each leaf with the ``indices`` of points closer to it than their search radius."""
        delta = points[indices] - points[indices].clip(self.low, self.high)
        indices = indices[(delta * delta).sum(axis=1) < squared_radii[indices]]
        if len(indices):
            if not self.halves:
                yield self, indices
            for child in self.halves:
                yield from child.near(points, indices, squared_radii)


def _build_tree_from_sample(
    vectors_df: DataFrame, block_items: int
) -> tuple[np.ndarray, _Region]:
    """Return the most frequent features and a k-d tree over them. Sampling only affects blocking."""
    fraction = min(
        1.0, TREE_SAMPLE_SIZE / max(vectors_df.count(), 1), 100 / block_items
    )
    sample_df = vectors_df.sample(fraction, seed=0)
    features_df = sample_df.select(
        explode("features").alias("feature"), lit(1).alias("uses")
    )
    top_features = top_k_groups(
        features_df, ["feature"], "uses", MAX_TREE_DIMENSIONS
    ).collect()
    axes = np.array(sorted(row.feature for row in top_features), dtype=np.int64)

    projections = [
        _project_onto_axes(batch.to_struct_array(), axes)
        for batch in sample_df.toArrow().to_batches()
    ]
    points = np.vstack([np.empty((0, len(axes) + 1)), *projections])
    tree = _Region(np.zeros(len(axes) + 1), np.ones(len(axes) + 1))
    tree.grow(points, block_items * fraction, itertools.count(), MAX_TREE_DEPTH)
    return axes, tree


def _to_dense_matrix(vectors: pa.StructArray, features: np.ndarray) -> np.ndarray:
    """Convert sparse vectors to a dense weight matrix over ``features``, which must be sorted."""
    feature_ids, weights = (
        vectors.field(name).flatten().to_numpy() for name in _VECTOR_COLUMNS
    )
    row_indices = np.repeat(
        np.arange(len(vectors)), vectors.field("features").value_lengths()
    )
    mask = np.isin(feature_ids, features)
    matrix = np.zeros((len(vectors), len(features)))
    matrix[row_indices[mask], np.searchsorted(features, feature_ids[mask])] = weights[
        mask
    ]
    return matrix


def _project_onto_axes(vectors: pa.StructArray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto ``axes`` and append the residual norm. Distances never increase."""
    projected = _to_dense_matrix(vectors, axes)
    return np.column_stack(
        [projected, np.sqrt(np.maximum(1 - (projected * projected).sum(axis=1), 0))]
    )


def _compute_cosine_similarities(
    queries: pa.StructArray, members: pa.StructArray
) -> np.ndarray:
    """Return the cosine similarity matrix of two bounded-size chunks, with -1 for self-matches."""
    features = np.unique(members.field("features").flatten())
    similarity = (
        _to_dense_matrix(queries, features) @ _to_dense_matrix(members, features).T
    )
    self_indices = pc.index_in(queries.field("item"), members.field("item"))
    similarity[
        np.flatnonzero(self_indices.is_valid()), self_indices.drop_null().to_numpy()
    ] = -1
    return similarity
