"""Precompute hashes for frequent values to avoid rehashing them on every row.

A bounded lookup table of common values is hashed and broadcast. Other values fall back to per-row
hashing, so the table's contents affect only performance, and the input is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, desc

from tallyhouse.vault.model import PERIOD_HUB, Hub, count_hashdiff

COMMON_KEYS = 200_000
PRECOMPUTED_COUNT_LIMIT = 4096
PRECOMPUTED_YEARS = range(1970, 2100)


def with_hashdiff(df: DataFrame) -> DataFrame:
    """Add the ``hashdiff`` of each row's count."""
    counts = df.sparkSession.range(PRECOMPUTED_COUNT_LIMIT, numPartitions=1).toDF(
        "cantidad"
    )
    return _with_precomputed_hash(
        df, counts, ["cantidad"], "hashdiff", count_hashdiff()
    )


def with_period_key(df: DataFrame) -> DataFrame:
    """Add the hash key of each row's ``anio_mes``."""
    months = df.sparkSession.range(
        12 * PRECOMPUTED_YEARS.start, 12 * PRECOMPUTED_YEARS.stop, 1, 1
    )
    calendar = months.selectExpr(
        "format_string('%d-%02d', id DIV 12, id % 12 + 1) AS anio_mes"
    )
    return _with_precomputed_hash(
        df, calendar, PERIOD_HUB.key_columns, PERIOD_HUB.hashkey, PERIOD_HUB.hash()
    )


def with_hub_key(df: DataFrame, hub: Hub, key_counts: DataFrame) -> DataFrame:
    """Add a hub's hash key. ``key_counts`` holds its key columns and a row count in ``load``."""
    key_totals = key_counts.groupBy(*hub.key_columns).agg(F.sum("load").alias("load"))
    frequent_keys = key_totals.orderBy(desc("load"), *hub.key_columns).limit(
        COMMON_KEYS
    )
    return _with_precomputed_hash(
        df, frequent_keys, hub.key_columns, hub.hashkey, hub.hash()
    )


def _with_precomputed_hash(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    output_column: str,
    hash_expr: Column,
) -> DataFrame:
    joined_df = df.join(
        broadcast(lookup_df.select(*join_keys, hash_expr.alias("_digest"))),
        list(join_keys),
        "left",
    )
    return joined_df.select(
        *df.columns, coalesce("_digest", hash_expr).alias(output_column)
    )
