"""Single-source shortest paths for graphs of any size and paths of any length.

Relaxing one hop per iteration would take as many iterations as the longest path has edges. Instead,
edges are partitioned into blocks by node ID range, a task runs Dijkstra's algorithm on a whole
block, and updates propagate only through nodes shared between blocks. One iteration is needed each
time a path crosses a block boundary. A high-degree node simply spans many blocks.
"""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running import with_running_totals
from tallyhouse.sources.scratch import stored

BLOCK_EDGES = 200_000

LABEL_SCHEMA = "node bigint, cost bigint, tie bigint"


def find_shortest_paths(edges_df: DataFrame, origin: int) -> DataFrame:
    """Return each reachable ``node`` with its minimum (``cost``, ``tie``) and predecessor ``via``.

    ``edges_df`` has one row per directed edge, with BIGINT ``source``, ``target``, ``cost`` and the
    tie-breaker ``tie``. The two weights must be non-negative and not both 0. ``via`` is the lowest
    predecessor ID on any shortest path, or null for the origin.
    """
    edges_df = edges_df.select("source", "target", "cost", "tie")
    order_by = [least("source", "target"), greatest("source", "target"), "source"]
    numbered_df = with_running_totals(edges_df, {"nth": lit(1)}, order_by)
    blocks_df = stored(
        numbered_df.selectExpr(
            *edges_df.columns, f"(nth - 1) div {BLOCK_EDGES} AS block"
        )
    )
    node_blocks_df = blocks_df.selectExpr("source AS node", "block").distinct()

    origin_sql = f"SELECT {origin:d}L AS node, 0L AS cost, 0L AS tie, -1L AS found_in"
    labels_df = stored(edges_df.sparkSession.sql(origin_sql))
    while True:
        updates_df = labels_df.join(node_blocks_df, "node").filter("found_in != block")
        if (frontier_df := stored(updates_df.drop("found_in"))).isEmpty():
            return _with_predecessors(labels_df.drop("found_in"), blocks_df)
        cogrouped = blocks_df.groupBy("block").cogroup(frontier_df.groupBy("block"))
        candidates_df = cogrouped.applyInArrow(
            _make_block_search(), f"{LABEL_SCHEMA}, found_in bigint"
        )
        # Nulls sort first, so an existing label wins ties and is not propagated again.
        union_df = labels_df.withColumn("found_in", lit(None)).union(candidates_df)
        best_df = union_df.groupBy("node").agg(
            F.min(struct("cost", "tie", "found_in")).alias("best")
        )
        labels_df = stored(best_df.select("node", "best.*"))


def _make_block_search():
    def run_dijkstra(block_key: tuple, edges: pa.Table, frontier: pa.Table) -> pa.Table:
        adjacency, settled = defaultdict(list), {}
        for edge in edges.to_pylist() if len(frontier) else ():
            adjacency[edge["source"]].append(
                (edge["cost"], edge["tie"], edge["target"])
            )
        queue = sorted(
            (label["cost"], label["tie"], label["node"])
            for label in frontier.to_pylist()
        )
        while queue:
            cost, tie, node = heapq.heappop(queue)
            if node not in settled:
                settled[node] = {
                    "node": node,
                    "cost": cost,
                    "tie": tie,
                    "found_in": block_key[0],
                }
                for edge_cost, edge_tie, target in adjacency[node]:
                    heapq.heappush(queue, (cost + edge_cost, tie + edge_tie, target))
        schema = pa.schema(
            dict.fromkeys(("node", "cost", "tie", "found_in"), pa.int64())
        )
        return pa.Table.from_pylist(list(settled.values()), schema)

    return run_dijkstra


def _with_predecessors(labels_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    reachable_edges_df = lookup_join(
        edges_df, labels_df.toDF("source", "cost_so_far", "tie_so_far"), ["source"]
    )
    predecessor = expr(
        "min(struct(cost_so_far + cost, tie_so_far + tie, source)).source AS via"
    )
    predecessors_df = reachable_edges_df.groupBy(col("target").alias("node")).agg(
        predecessor
    )
    is_origin = (col("cost") == 0) & (col("tie") == 0)
    return labels_df.join(predecessors_df, "node", "left").withColumn(
        "via", when(~is_origin, col("via"))
    )
