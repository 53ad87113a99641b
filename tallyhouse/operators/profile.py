"""Exact data profiling: nulls, distinct values, duplicates and zeros."""

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    col,
    count,
    count_if,
    lit,
    posexplode,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.numbers import percent, total
from tallyhouse.operators.joins import KeyBloomFilter
from tallyhouse.operators.months import Aggregates, aggregate_by_month
from tallyhouse.operators.reshape import distinct_combinations, outer_join_all, stack
from tallyhouse.sources.scratch import pin

# Approximate maximum number of rows each task aggregates during duplicate detection.
TASK_ROWS = 1_000_000

# Rows with more copies than this are counted without repartitioning, to avoid skew.
MOST_MOVED_COPIES = 10_000


def null_count(column: str) -> Column:
    """Return an aggregate expression that counts the nulls in ``column``."""
    return F.expr(f"count_if({quoted(column)} IS NULL)")


def null_counts(df: DataFrame) -> DataFrame:
    """Return the ``null_count`` for each ``column_name``. Empty strings do not count as null."""
    return profile_table(df).select("column_name", "null_count")


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's name, position, data type, row count and null count in one pass."""
    counts_df = df.agg(
        count("*").alias("row_count"),
        array(*map(null_count, df.columns)).alias("nulls"),
    )
    names, types = (lit(list(values)) for values in zip(*df.dtypes))
    return counts_df.select(
        "row_count", posexplode("nulls").alias("place", "null_count")
    ).select(
        names[col("place")].alias("column_name"),
        (col("place") + 1).alias("position"),
        types[col("place")].alias("data_type"),
        "row_count",
        "null_count",
    )


def profile_table_with_cardinality(df: DataFrame) -> DataFrame:
    """Extend ``profile_table`` with each column's exact count of distinct non-null values."""
    # Use one struct field per data type, because casting to string can merge distinct values.
    slot_types = sorted({dtype for _, dtype in df.dtypes})

    def build_struct_sql(position: int, name: str, dtype: str) -> str:
        value_exprs = (
            name if slot_type == dtype else f"CAST(NULL AS {slot_type})"
            for slot_type in slot_types
        )
        fields = ", ".join(
            f"{expr} AS slot{index}" for index, expr in enumerate(value_exprs)
        )
        return f"struct({position} AS position, {name} IS NOT NULL AS known, {fields})"

    structs = (
        build_struct_sql(pos, quoted(name), dtype)
        for pos, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    distinct_df = df.selectExpr(f"inline(array({', '.join(structs)}))").distinct()
    counts_df = distinct_df.groupBy("position").agg(
        count_if("known").alias("distinct_count")
    )
    profile_df = profile_table(df)
    distinct_count = zeroifnull("distinct_count").alias("distinct_count")
    return outer_join_all([profile_df, counts_df], ["position"]).select(
        *profile_df.columns, distinct_count
    )


def count_distinct_values(
    df: DataFrame,
    columns: Mapping[str, str],
    group_by: Sequence[str] = (),
    count_null: bool = False,
) -> DataFrame:
    """Return exact distinct counts of categorical ``columns``, given as output name -> column.

    Spark expands each row once per distinct aggregate, so the input is deduplicated first.
    """
    template = "count(DISTINCT {0})"
    if count_null:
        template += " + least(count_if({0} IS NULL), 1)"
    return (
        distinct_combinations(df, *group_by, *columns.values())
        .groupBy(*group_by)
        .agg(
            *(
                F.expr(template.format(quoted(column))).alias(name)
                for name, column in columns.items()
            )
        )
    )


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], aggregates: Aggregates | None = None
) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``, treating nulls as equal."""
    aggregates = {"copies": ("count", lit(1)), **(aggregates or {})}
    if "mes" in keys and ("mes", "tinyint") in df.dtypes:
        counts_df = aggregate_by_month(
            df, [key for key in keys if key != "mes"], aggregates
        )
    else:
        counts_df = df.groupBy(*keys).agg(
            *(
                call_function(*aggregate).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
    return counts_df.filter("copies > 1").select(*keys, *aggregates)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return a single-row count of full-row duplicates; three identical rows count as 2.

    Identical rows have the same hash, so only rows with a repeated hash are compared in full.
    Spark sizes scan tasks by compressed bytes, which does not bound their row count, so hashes and
    rows are repartitioned to about ``TASK_ROWS`` per task before aggregation.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(df.count() / TASK_ROWS))
    hashable_columns = (
        quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
    )
    hashed_df = df.withColumn("_row_hash", xxhash64(lit(0), *hashable_columns))
    duplicate_hashes_df = pin(
        _count_row_hashes(hashed_df, num_partitions).filter("copies > 1")
    )
    candidates_df = KeyBloomFilter(duplicate_hashes_df.select("_row_hash")).candidates(
        hashed_df
    )

    skewed_hashes_df = duplicate_hashes_df.filter(
        col("copies") > MOST_MOVED_COPIES
    ).select("_row_hash")
    if skewed_hashes_df.isEmpty():
        subsets = [candidates_df.repartition(num_partitions, "_row_hash")]
    else:
        skewed_df, non_skewed_df = KeyBloomFilter(skewed_hashes_df).split(candidates_df)
        subsets = [skewed_df, non_skewed_df.repartition(num_partitions, "_row_hash")]

    # Include the hash in the grouping keys so repartitioned rows are not shuffled again.
    keys = [*map(quoted, df.columns), "_row_hash"]
    duplicates_df = stack(
        [duplicate_keys(subset_df, keys).select("copies") for subset_df in subsets]
    )
    return duplicates_df.agg(total(col("copies") - 1).alias("duplicate_rows"))


def _count_row_hashes(hashed_df: DataFrame, num_partitions: int) -> DataFrame:
    """Count the ``copies`` of each ``_row_hash``, spread evenly over ``num_partitions``.

    A plain ``groupBy`` would hold all of a scan task's hashes in memory. Pre-aggregating per batch
    holds only that batch, and still prevents skew from heavily duplicated rows.
    """

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                batch[0].value_counts().flatten(), ["_row_hash", "copies"]
            )

    counts_df = hashed_df.select("_row_hash").mapInArrow(
        count_per_batch, "_row_hash long, copies long"
    )
    repartitioned_df = counts_df.repartition(num_partitions, "_row_hash")
    return repartitioned_df.groupBy("_row_hash").agg(F.sum("copies").alias("copies"))


def compute_zero_share(df: DataFrame, measure: str) -> DataFrame:
    """Return one row with the count and percentage of zero and non-zero ``measure`` values."""
    return df.agg(*zero_share_exprs(measure))


def zero_share_exprs(measure: str) -> list[Column]:
    """Return the aggregate expressions used by ``compute_zero_share``."""
    row_count = count("*")
    zero_count = count_if(col(measure) == 0)
    return [
        zero_count.alias("zero_rows"),
        percent(zero_count, row_count).alias("zero_pct"),
        (row_count - zero_count).alias("nonzero_rows"),
        percent(row_count - zero_count, row_count).alias("nonzero_pct"),
    ]


def months_covered(df: DataFrame) -> DataFrame:
    """Return the distinct values of ``mes`` in ascending order."""
    return df.select("mes").distinct().orderBy(asc_nulls_last("mes"))
