"""Municipalities that resemble each other in their mix of offences, whatever their size."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from tallyhouse.analytics.municipalities import sum_positive_counts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.neighbours import find_nearest_by_cosine
from tallyhouse.operators.running import with_running_totals
from tallyhouse.schema import make_schema
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import pin

# k-means can settle badly, so the best of several seeded starts is kept.
NUM_RESTARTS = 4


def find_peer_groups(
    monthly: DataFrame, peers: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Each municipality's peers by the cosine of their totals per offence type.

    No municipality that is left out is more similar than the last peer by more than ``tolerance``.
    """
    totals = sum_positive_counts(monthly, ["cvegeo", "tipo_delito"])
    nearest = find_nearest_by_cosine(totals, peers, tolerance)
    return nearest.withColumnsRenamed({"item": "cvegeo", "peer": "peer_cvegeo"})


def cluster_risk_profiles(monthly: DataFrame, clusters: int = 6) -> DataFrame:
    """Cluster the municipalities by each legal interest's share of their offences.

    ``distance`` is from the municipality's shares, all of them, to the mean of its cluster's.
    """
    amounts = map_from_entries(collect_list(struct("bien_juridico", "total")))
    profiles = pin(
        sum_positive_counts(monthly, ["cvegeo", "bien_juridico"])
        .groupBy("cvegeo")
        .agg(amounts.alias("amounts"), F.sum("total").alias("total"))
        .selectExpr(
            "cvegeo",
            "total",
            "transform_values(amounts, (_, n) -> n / total) AS shares",
        )
        .sortWithinPartitions("cvegeo")
    )
    return _with_centroid_distance(pin(_assign_clusters(profiles, clusters)))


def _explode_shares(profiles: DataFrame) -> DataFrame:
    return profiles.select("*", explode("shares").alias("interest", "share")).drop(
        "shares"
    )


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add each profile's ``cluster``. No more different profiles than clusters need no fit."""
    entries = xxhash64(sort_array(map_entries("shares")))
    different = sorted(
        row[0] for row in profiles.select(entries).distinct().head(clusters + 1)
    )
    if clusters == 1 or not different:
        return profiles.withColumn("cluster", lit(0))
    if len(different) <= clusters:
        place = array_position(lit(different).cast("array<bigint>"), entries) - 1
        return profiles.withColumn("cluster", place.cast("int"))
    points = pin(
        profiles.join(_to_sparse_features(profiles), "cvegeo").sortWithinPartitions(
            "cvegeo"
        )
    )
    starts = (
        KMeans(k=clusters, seed=seed, maxIter=100) for seed in range(NUM_RESTARTS)
    )
    models = run_in_parallel(
        profiles.sparkSession, (partial(start.fit, points) for start in starts)
    )
    best = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    return best.setPredictionCol("cluster").transform(points).drop("features")


def _to_sparse_features(profiles: DataFrame) -> DataFrame:
    """Each profile as ``features``, with an axis for every spelling of a legal interest."""
    shares = _explode_shares(profiles)
    axes = with_running_totals(
        shares.select("interest").distinct(), {"axis": lit(1)}, ["interest"]
    )
    entries = "sort_array(collect_list(named_struct('axis', axis - 1, 'share', share)))"
    contents = f"'indices', {entries}.axis, 'values', {entries}.share"
    layout = f"'type', 0, 'size', max(axis_overall), {contents}"
    # SQL has no constructor for sparse vectors, but the JSON reader takes their stored layout.
    text = expr(f"to_json(named_struct('vector', named_struct({layout})))")
    vector = from_json(text, make_schema(vector=VectorUDT()))["vector"]
    return (
        lookup_join(shares, axes, ["interest"])
        .groupBy("cvegeo")
        .agg(vector.alias("features"))
    )


def _with_centroid_distance(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("cluster").count()
    centres = pin(
        _explode_shares(members)
        .groupBy("cluster", "interest")
        .agg(F.sum("share").alias("mass"))
        .join(broadcast(sizes), "cluster")
        .select("cluster", "interest", (col("mass") / col("count")).alias("centre"))
    )
    lengths = centres.groupBy("cluster").agg(
        F.sum(col("centre") ** 2).alias("squared_length")
    )
    # Start from the distance of a profile of zeros, and correct it for each share that is there.
    correction = F.sum(col("share") * (col("share") - 2 * col("centre")))
    squared = greatest(F.max("squared_length") + correction, lit(0.0))
    return (
        lookup_join(_explode_shares(members), centres, ["cluster", "interest"])
        .join(broadcast(lengths), "cluster")
        .groupBy("cvegeo", "total", "cluster")
        .agg(sqrt(squared).alias("distance"))
    )
