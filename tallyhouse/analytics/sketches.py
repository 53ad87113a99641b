"""Low-cost statistics over the whole silver layer, using one scan and mergeable sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from tallyhouse.analytics.series import MUNICIPALITY_OFFENCE_KEYS
from tallyhouse.functions.hashing import fingerprint
from tallyhouse.functions.numbers import exact, total
from tallyhouse.operators.ranking import sum_by_group
from tallyhouse.operators.reshape import filter_not_null
from tallyhouse.schema import OFFENCE_LEVELS, SNAPSHOT_DATE

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def catalog_cardinality(silver: DataFrame) -> DataFrame:
    """Estimate distinct counts of municipalities, offence classes, series and cells per snapshot.

    The ``ALL`` row unions the per-snapshot sketches, so a key in several snapshots counts once.
    """
    keys = {
        "municipalities": fingerprint("clave_municipio"),
        "offence_classes": col("offence"),
        "series": fingerprint("clave_municipio", "offence"),
        "cells": fingerprint("clave_municipio", "offence", "anio", "mes"),
    }
    per_date = (
        silver.withColumn("offence", fingerprint(*OFFENCE_LEVELS))
        .groupBy(col(SNAPSHOT_DATE).alias("ingestion_date"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(key, HLL_PRECISION).alias(name)
                for name, key in keys.items()
            ),
        )
    )
    overall = per_date.agg(lit("ALL"), total("row_count"), *map(hll_union_agg, keys))
    return per_date.union(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in keys}
    )


def estimate_count_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of positive counts per offence type and year."""
    group_keys = ["tipo_delito", "anio"]
    estimates = percentile_approx(
        "cantidad", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_not_null(silver.filter("cantidad > 0"), *group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(silver: DataFrame, k: int = 1000) -> DataFrame:
    """Find (municipality, offence type) pairs that account for at least ``1/k`` of all offences.

    At most ``k`` pairs can qualify, and none exceeds the grand total. Each task therefore only
    needs to emit its top ``k + 1`` rows, and the resulting totals are exact.
    """
    pair_totals = sum_by_group(
        silver.filter("cantidad > 0"), MUNICIPALITY_OFFENCE_KEYS, "cantidad"
    )
    estimated_total = col("estimated_total")
    rollup_totals = pair_totals.groupingSets(
        [list(MUNICIPALITY_OFFENCE_KEYS), []], *MUNICIPALITY_OFFENCE_KEYS
    ).agg(F.sum("total").alias("estimated_total"))
    top_k = rollup_totals.orderBy(estimated_total.desc()).limit(k + 1)
    candidates = top_k.withColumn(
        "grand_total", F.max(estimated_total).over(Window.partitionBy())
    )
    return filter_not_null(candidates, *MUNICIPALITY_OFFENCE_KEYS).filter(
        exact(estimated_total) * k >= col("grand_total")
    )
