"""Joins that tolerate data skew, where one key accounts for a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.numbers import MEBIBYTE, total
from tallyhouse.sources.scratch import pin, materialize_with_metric

BROADCAST_BYTES = 64 * MEBIBYTE

# Above the broadcast limit, keys with more than 1 / SKEW_BUCKETS of the fact rows are salted.
SKEW_BUCKETS = 1000

# Maximum number of 64-bit words in a ``KeyBloomFilter``, which keeps it below the broadcast limit.
FILTER_WORDS = 2**21


def estimate_size_in_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates in-memory size, for which file size is a poor proxy."""

    def estimate_field_size(field: StructField) -> str:
        name = quoted(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            return f"16L + coalesce(octet_length({name}), 0)"
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            return f"16L + 4L * coalesce(octet_length(CAST({name} AS STRING)), 0)"
        return "8L"

    return total(expr(" + ".join(["16L", *map(estimate_field_size, df.schema)])))


def lookup_join(
    fact_df: DataFrame, dim_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``fact_df`` to a dimension with one row per key. ``how`` is inner, left, semi or anti.

    The dimension is materialized once and its size estimated. If small, it is broadcast to avoid
    shuffling the fact table; otherwise both sides are shuffled and hot keys are salted.
    """
    dim_df, size_bytes = materialize_with_metric(dim_df, estimate_size_in_bytes(dim_df))
    if size_bytes <= BROADCAST_BYTES:
        return fact_df.join(broadcast(dim_df), list(on), how)
    return salted_join(fact_df, dim_df, on, how)


def salted_join(
    fact_df: DataFrame, dim_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, giving each hot key one salt per ``1 / SKEW_BUCKETS`` of the fact rows.

    Fewer than ``SKEW_BUCKETS`` keys can be hot, and the dimension grows by fewer than that many
    rows. The salt comes from the source partition ID, so identical rows are also spread out.
    """
    fact_key_hash = xxhash64(*on)
    hot_keys = _find_hot_keys(fact_df, fact_key_hash)

    def get_salt_count(key_hash: Column) -> Column:
        salt_counts = expr(
            f"map({', '.join(f'{value}L, {n}' for value, n in hot_keys.items())})"
        )
        return (
            when(key_hash.isin(*hot_keys), salt_counts[key_hash]).otherwise(1)
            if hot_keys
            else lit(1)
        )

    # Cast to the fact table's key types, since equal values of different types hash differently.
    dim_key_hash = xxhash64(
        *(col(name).try_cast(fact_df.schema[name].dataType) for name in on)
    )
    replicated_df = dim_df.withColumn(
        "_salt", explode(sequence(lit(0), get_salt_count(dim_key_hash) - 1))
    )
    salted_df = fact_df.withColumn(
        "_salt", spark_partition_id() % get_salt_count(fact_key_hash)
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(fact_df: DataFrame, key: Column) -> dict[int, int]:
    """Map each ``key`` value with more than ``1 / SKEW_BUCKETS`` of the rows to its salt count."""
    counts_df = (
        fact_df.groupBy(key.alias("key"))
        .count()
        .rollup("key")
        .agg(total("count").alias("n"))
    )
    top_counts = dict(
        counts_df.orderBy(desc("n"), "key").limit(SKEW_BUCKETS + 1).collect()
    )
    bucket_size = max(1, top_counts.pop(None, 0) / SKEW_BUCKETS)
    return {
        value: math.ceil(count / bucket_size)
        for value, count in top_counts.items()
        if count > bucket_size
    }


class KeyBloomFilter:
    """A bounded-size Bloom filter of a table's keys, to split off unmatched rows before a shuffle.

    It has no false negatives, but false positives increase with the number of keys, so downstream
    steps must still match exactly. Rows with equal keys always get the same result.
    """

    def __init__(self, keys_df: DataFrame):
        self._fields = keys_df.schema.fields
        word_index, bitmask = self._place()
        self._words = pin(
            keys_df.groupBy(word_index.alias("_word")).agg(
                bit_or(bitmask).alias("_bits")
            )
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        word_index, bitmask = self._place()
        probed_df = df.withColumn("_word", word_index).join(
            broadcast(self._words), "_word", "left"
        )
        might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return tuple(
            probed_df.filter(condition).drop("_word", "_bits")
            for condition in (might_match, ~might_match)
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.split(df)[0]

    def _place(self) -> tuple[Column, Column]:
        """Return a key's word index and the mask of its three bits within that word."""
        key_hash = xxhash64(
            *(col(quoted(f.name)).try_cast(f.dataType) for f in self._fields)
        )
        one = lit(1).cast("bigint")
        # Shift amounts are taken modulo 64, so each uses six bits of the hash.
        a, b, c = (
            call_function("shiftleft", one, shiftright(key_hash, offset))
            for offset in (40, 46, 52)
        )
        return pmod(key_hash, lit(FILTER_WORDS)), a.bitwiseOR(b).bitwiseOR(c)


def filter_new_records(
    incoming_df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``existing_df``. Both sides have unique keys and may be large."""
    # Spark would push an anti join below the aggregation that deduplicated the incoming keys and
    # shuffle the raw rows, including hot keys. An outer join is not pushed down.
    existing_keys_df = existing_df.select(*on, lit(True).alias("_stored")).hint("merge")
    return (
        incoming_df.join(existing_keys_df, list(on), "left")
        .filter("_stored IS NULL")
        .drop("_stored")
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the child keys missing from the parent, with each key's row count in ``rows``.

    A null key is always an orphan. Both sides are counted in one aggregation to avoid join skew.
    """
    keys_df = child_df.select(*on, lit(1).alias("pointer")).union(
        parent_df.select(*on, lit(0))
    )
    counts_df = keys_df.groupBy(*on).agg(
        F.sum("pointer").alias("rows"), F.min("pointer").alias("alone")
    )
    has_null_key = " OR ".join(f"{quoted(name)} IS NULL" for name in on)
    return counts_df.filter(f"rows > 0 AND (alone = 1 OR {has_null_key})").drop("alone")


def audit_key_integrity(keys_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Check uniqueness and referential integrity in a single shuffle of the keys.

    ``keys_df`` has a ``key`` column and an ``owner`` flag: true for primary keys, false for foreign
    keys. Returns the primary key row count (``owner_rows``), the ``null_keys`` and
    ``duplicate_keys`` among those rows, and the unmatched foreign key row count (``orphan_rows``).
    """
    key_counts_df = keys_df.groupBy(*by, "key").agg(
        expr("count_if(owner) AS owners"), expr("count_if(NOT owner) AS pointers")
    )
    return key_counts_df.groupBy(*by).agg(
        total("owners").alias("owner_rows"),
        total(expr("IF(key IS NULL, owners, 0)")).alias("null_keys"),
        expr("count_if(owners > 1) AS duplicate_keys"),
        total(expr("IF(key IS NULL OR owners = 0, pointers, 0)")).alias("orphan_rows"),
    )
