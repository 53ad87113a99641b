"""Spatial analysis of offences: hotspot detection and low-risk freight routing."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, sqrt, try_divide, when

from tallyhouse.analytics.rates import PER_INHABITANTS, aggregate_population
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.paths import find_shortest_paths
from tallyhouse.schema import ANALYSIS_YEAR
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import pin

MUNICIPALITY_COL = "clave_municipio"
THEFT = "Robo"
HOTSPOT_Z_THRESHOLD = 1.96


def find_hotspots(
    silver: DataFrame, census: DataFrame, links: DataFrame, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Score each municipality with a rate in ``year`` and group adjacent hotspots into zones.

    ``z_score`` is the Getis-Ord Gi* statistic, which measures how far the rates of a municipality
    and its neighbours exceed the national mean. It is null when all rates are equal or the
    municipality borders all others.
    """
    valid_counts = silver.filter(
        f"anio = {year:d} AND mes BETWEEN 1 AND 12 AND cantidad >= 0"
    )
    totals = valid_counts.groupBy(MUNICIPALITY_COL, "anio").agg(
        F.sum("cantidad").alias("total")
    )
    rate = (col("total") * float(PER_INHABITANTS) / col("population")).alias("rate")
    rates = pin(
        totals.join(aggregate_population(census), [MUNICIPALITY_COL, "anio"]).select(
            MUNICIPALITY_COL, rate
        )
    )
    stddev_expr = "IF(min(rate) < max(rate), stddev_pop(rate), NULL)"
    global_stats = rates.selectExpr(
        "double(count(*))", "avg(rate)", stddev_expr
    ).first()
    n, mean, stddev = map(lit, global_stats)

    border_edges = (
        _to_bidirectional_edges(links.filter("shares_border"))
        .select("source", "target")
        .distinct()
    )
    border_edges = pin(
        lookup_join(border_edges, rates.toDF("target", "rate"), ["target"])
    )
    neighbour_stats = border_edges.groupBy(col("source").alias(MUNICIPALITY_COL)).agg(
        count("*").alias("neighbours"), F.sum(col("rate") - mean).alias("excess")
    )
    weight_sum = col("neighbours") + 1
    excess = col("excess") + col("rate") - mean
    standard_error = stddev * sqrt(try_divide(weight_sum * (n - weight_sum), n - 1))
    z_score = when(weight_sum < n, try_divide(excess, standard_error))
    scored = rates.join(neighbour_stats, MUNICIPALITY_COL, "left").fillna(
        0, ["neighbours", "excess"]
    )
    scored = pin(
        scored.select(MUNICIPALITY_COL, "rate", "neighbours", z_score.alias("z_score"))
    )

    hotspots = scored.filter(col("z_score") > HOTSPOT_Z_THRESHOLD).select(
        MUNICIPALITY_COL
    )
    hotspot_edges = border_edges.select("source", "target")
    for endpoint_col in hotspot_edges.columns:
        hotspot_edges = lookup_join(
            hotspot_edges, hotspots.toDF(endpoint_col), [endpoint_col], "semi"
        )
    zone_candidates = (
        hotspots.select(MUNICIPALITY_COL, MUNICIPALITY_COL)
        .toDF(MUNICIPALITY_COL, "zone")
        .union(connected_components(hotspot_edges))
    )
    zone_members = zone_candidates.groupBy(MUNICIPALITY_COL).agg(
        F.min("zone").alias("zone_code")
    )
    zone_sizes = zone_members.groupBy("zone_code").agg(count("*").alias("zone_size"))
    zones = lookup_join(zone_members, zone_sizes, ["zone_code"])
    return scored.join(zones, MUNICIPALITY_COL, "left").select(
        *scored.columns, "zone_code", "zone_size"
    )


def find_freight_routes(
    silver: DataFrame,
    links: DataFrame,
    depot: int | None = None,
    year: int = ANALYSIS_YEAR,
    offence_type: str = THEFT,
) -> DataFrame:
    """Find the safest and shortest routes from ``depot`` to each municipality with a road.

    A route's risk is the sum of offences of the given type and year in every municipality it
    enters. The safest route breaks ties by distance, and the shortest by risk. ``via`` is the
    destination's predecessor on the safest route. Route columns are null for unreachable
    municipalities. ``depot`` defaults to the municipality with the most road connections.
    """
    roads = (
        _to_bidirectional_edges(links.filter("road_km > 0"))
        .groupBy("source", "target")
        .min("road_km")
    )
    offence_filter = (col("anio") == year) & (col("tipo_delito") == offence_type)
    thefts = (
        silver.filter(offence_filter)
        .filter("cantidad > 0")
        .groupBy(MUNICIPALITY_COL)
        .sum("cantidad")
    )
    roads = roads.toDF("source", "target", "km")
    thefts = thefts.toDF("target", "thefts")
    edges = lookup_join(roads, thefts, ["target"], "left")
    edges = pin(edges.fillna(0, ["thefts"]))
    node_degrees = edges.groupBy(col("source").alias(MUNICIPALITY_COL)).count()
    if depot is None:
        depot, _ = node_degrees.orderBy(desc("count"), MUNICIPALITY_COL).first() or (
            0,
            0,
        )

    def find_routes_by(cost_col: str, tiebreak_col: str) -> DataFrame:
        return find_shortest_paths(
            edges.withColumnsRenamed({cost_col: "cost", tiebreak_col: "tie"}), depot
        )

    searches = [
        partial(find_routes_by, "thefts", "km"),
        partial(find_routes_by, "km", "thefts"),
    ]
    safest, shortest = run_in_parallel(links.sparkSession, searches)
    return (
        node_degrees.drop("count")
        .join(
            safest.toDF(MUNICIPALITY_COL, "safest_thefts", "safest_km", "via"),
            MUNICIPALITY_COL,
            "left",
        )
        .join(
            shortest.drop("via").toDF(
                MUNICIPALITY_COL, "shortest_km", "shortest_thefts"
            ),
            MUNICIPALITY_COL,
            "left",
        )
    )


def _to_bidirectional_edges(links: DataFrame) -> DataFrame:
    endpoints_expr = "stack(2, municipio_a, municipio_b, municipio_b, municipio_a) AS (source, target)"
    return links.filter("municipio_a != municipio_b").selectExpr(
        endpoints_expr, "road_km"
    )
