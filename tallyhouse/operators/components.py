"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
never increases the edge count and needs about log n iterations, even for a single long chain.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import pin, materialize_with_metric, stored

# Number of edges contracted together within a task before the distributed iterations begin.
TASK_EDGES = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node ID connected to it.

    ``edges_df`` has two BIGINT columns. A component's smallest node has no output row of its own.
    """
    graph_df, num_edges = materialize_with_metric(
        _canonicalize_edges(edges_df), count("*")
    )
    graph_df = pin(
        _contract_local_components(
            graph_df.coalesce(math.ceil(max(num_edges, 1) / TASK_EDGES))
        )
    )
    while num_edges > TASK_EDGES and not _is_star_forest(graph_df):
        # A checkpoint would inherit the size estimates of all earlier self-joins, whose number of
        # digits grows exponentially. Writing a table resets the estimate to the actual size.
        graph_df = stored(_small_star(_large_star(graph_df)))
    return graph_df.toDF("node", "component")


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints_df = edges_df.toDF("a", "b").filter("a != b")
    return endpoints_df.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    ).distinct()


def _contract_local_components(edges_df: DataFrame) -> DataFrame:
    """Contract each chunk of edges into stars locally, which avoids most distributed iterations."""
    chunk_size = TASK_EDGES

    def contract_to_stars(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.concat_batches(chunk)
        nodes, endpoints = np.unique([edges["high"], edges["low"]], return_inverse=True)
        parent = np.arange(len(nodes))
        while not np.array_equal(*(roots := parent[endpoints.reshape(2, -1)])):
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        is_child = parent != np.arange(len(nodes))
        return pa.record_batch(
            {"high": nodes[is_child], "low": nodes[parent[is_child]]}
        )

    def contract_partition(batches):
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield contract_to_stars(chunk)
                chunk = []
        if chunk:
            yield contract_to_stars(chunk)

    return edges_df.mapInArrow(contract_partition, "high bigint, low bigint")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    parents_df = edges_df.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("parent")
    )
    joined_df = lookup_join(
        edges_df, parents_df.withColumnRenamed("node", "low"), ["low"], "left"
    )
    return joined_df.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    parents_df = edges_df.groupBy("high").agg(F.min("low").alias("parent"))
    return _canonicalize_edges(
        lookup_join(edges_df, parents_df, ["high"])
        .select("low", "parent")
        .union(parents_df)
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node is either a leaf with one edge or a root with only incoming edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, points)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees_df.filter("points AND edges > 1").isEmpty()
