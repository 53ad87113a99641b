"""Pack a silver micro-batch into yearly rows, which are used to load all six Data Vault tables.

Each month's distinct counts are stored as a bitmap: bit ``n`` of its ``_counts`` represents the
count ``32 * _block + n``. This needs few rows per year and loses no counts when keys are duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, collect_list, expr, inline, struct, xxhash64

from tallyhouse.operators.joins import KeyBloomFilter, filter_new_records
from tallyhouse.operators.months import unpack_months
from tallyhouse.operators.reshape import stack, filter_not_null
from tallyhouse.schema import SNAPSHOT_DATE
from tallyhouse.vault.build import earliest_audit_exprs
from tallyhouse.vault.model import (
    AUDIT_COLUMN_MAP,
    LINK_KEY,
    MUNICIPALITY_HUB,
    OFFENCE_HUB,
    STATE_HUB,
)
from tallyhouse.vault.recurring import with_hashdiff
from tallyhouse.vault.years import (
    LINK_YEAR_KEY,
    aggregate_by_period,
    with_link_keys,
    with_period_column,
)

COUNT_KEY = (LINK_KEY, "ingestion_date", "cantidad", "key_range")
# Rows with the same link year and release share a ``year_hash``.
_SATELLITE_COLUMNS = (*COUNT_KEY, "year_hash", *AUDIT_COLUMN_MAP.values())


def pack_batch(silver_df: DataFrame) -> DataFrame:
    """Aggregate to one row per raw business key variant, year, release, lineage and count block."""
    business_keys = [
        column
        for hub in (STATE_HUB, MUNICIPALITY_HUB, OFFENCE_HUB)
        for column in hub.key_columns
    ]
    prepared_df = silver_df.selectExpr(
        "*", f"{SNAPSHOT_DATE} AS ingestion_date", "cantidad >> 5 AS _block"
    )
    aggregations = {"_counts": ("bit_or", expr("shiftleft(1L, int(cantidad & 31))"))}
    packed_df = aggregate_by_period(
        prepared_df,
        [*business_keys, "ingestion_date", *AUDIT_COLUMN_MAP, "_block"],
        aggregations,
    )
    hashed_df = packed_df.select("*", MUNICIPALITY_HUB.hash(), OFFENCE_HUB.hash())
    return hashed_df.withColumn("year_hash", xxhash64(*LINK_YEAR_KEY, "ingestion_date"))


def distinct_periods_by(packed_df: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct combination of ``columns`` and ``anio_mes`` in the packed years."""
    merged_df = packed_df.groupBy(*columns, "_year", "_dozen").agg(
        bit_or("_filled").alias("_filled")
    )
    return with_period_column(unpack_months(merged_df, []))


def unpack_months_with_keys(packed_df: DataFrame) -> DataFrame:
    """Unpack link years into months with their keys, in ``key_range`` order within partitions."""
    sorted_df = packed_df.sortWithinPartitions(key_range("_year"))
    return with_link_keys(unpack_months(sorted_df, [])).select("*", key_range())


def get_new_satellite_rows(packed_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the satellite rows of a packed batch that are not in ``existing_df``.

    A year that appears once and has no existing rows for its release is entirely new, so its
    unpacked rows are never shuffled. The rest are deduplicated and compared row by row.
    """
    packed_df = filter_not_null(packed_df, *LINK_YEAR_KEY, "_block")
    candidates_df = packed_df
    new_years_df = packed_df.limit(0)
    # Existing rows without a ``year_hash`` could belong to any year, which rules out prefiltering.
    if existing_df.filter("year_hash IS NULL").isEmpty():
        bloom_filter = KeyBloomFilter(
            _find_years_to_deduplicate(packed_df, existing_df)
        )
        (candidates_df, new_years_df), existing_df = bloom_filter.split(
            packed_df
        ), bloom_filter.candidates(existing_df)
    by_key = _explode_counts(unpack_months_with_keys(candidates_df)).groupBy(
        *COUNT_KEY, "year_hash"
    )
    deduplicated_df = filter_new_records(
        by_key.agg(*earliest_audit_exprs()), existing_df, COUNT_KEY
    )
    fast_path_df = _explode_counts(
        _unpack_release_months(new_years_df)
    ).withColumnsRenamed(AUDIT_COLUMN_MAP)
    fast_path_df, deduplicated_df = (
        with_hashdiff(df.select(*_SATELLITE_COLUMNS))
        for df in (fast_path_df, deduplicated_df)
    )
    return fast_path_df.union(deduplicated_df.sortWithinPartitions("key_range"))


def key_range(period_column: str = "anio_mes") -> Column:
    """Assign one of 25,600 buckets by two-digit year and the municipality hash key's first byte."""
    year_expr = f"pmod(coalesce(try_cast(left({period_column}, 4) AS INT), 0), 100)"
    first_byte_expr = f"int(conv(left({MUNICIPALITY_HUB.hashkey}, 2), 16, 10))"
    return expr(f"{year_expr} * 256 + {first_byte_expr}").alias("key_range")


def _find_years_to_deduplicate(
    packed_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the ``year_hash`` of years that have duplicate count blocks or existing rows."""
    block_counts_df = packed_df.groupBy("year_hash", "_block").count()
    existing_hashes_df = existing_df.select("year_hash").distinct().hint("merge")
    candidates_df = stack(
        [
            block_counts_df.filter("count > 1"),
            block_counts_df.join(existing_hashes_df, "year_hash"),
        ]
    )
    return candidates_df.select("year_hash")


def _unpack_release_months(packed_df: DataFrame) -> DataFrame:
    """Like ``unpack_months_with_keys``, but hash each link key only once across releases."""
    release_struct = struct(
        "ingestion_date", "year_hash", *AUDIT_COLUMN_MAP, "_block", "_counts"
    )
    merged_df = packed_df.groupBy(*LINK_YEAR_KEY, "_dozen").agg(
        bit_or("_filled").alias("_filled"),
        collect_list(release_struct).alias("_offers"),
    )
    return unpack_months_with_keys(merged_df).select("*", inline("_offers"))


def _explode_counts(months_df: DataFrame) -> DataFrame:
    """Explode each month's bitmap into one row per count."""
    bitmaps_df = months_df.selectExpr(
        "*", "_counts[coalesce(mes - 1, 0)] AS _set"
    ).filter("_set IS NOT NULL")
    positions_expr = (
        "IF(bit_count(_set) = 1, array(bit_count(_set - 1)), sequence(0, 31))"
    )
    set_bits_df = bitmaps_df.selectExpr(
        "*", f"explode({positions_expr}) AS _bit"
    ).filter("getbit(_set, _bit) = 1")
    return set_bits_df.selectExpr("*", "32 * _block + _bit AS cantidad")
