"""Rebalance skewed scan partitions before expensive work that has no shuffle of its own.

Scans are split by bytes. Duplicate rows compress to almost nothing, so any number of them can end
up in one partition. A file stored as a single value also goes to one partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

# Minimum number of rows that justifies the overhead of a task and its output file.
LEAST_TASK_ROWS = 5000


def estimate_rebalance_partitions(loads_df: DataFrame, min_load: int) -> int:
    """Return the partition count to rebalance to, or 0 if no ``load`` exceeds twice the target.

    The target is the total load divided by the default parallelism, but at least ``min_load``.
    """
    max_load, total_load = (
        load or 0 for load in loads_df.agg(F.max("load"), F.sum("load")).first()
    )
    target_load = max(
        min_load, total_load // loads_df.sparkSession.sparkContext.defaultParallelism
    )
    return total_load // target_load if max_load > 2 * target_load else 0


def estimate_partitions_by_weight(df: DataFrame, weight: Column, min_load: int) -> int:
    """Call ``estimate_rebalance_partitions`` with each partition's total ``weight`` as its load."""
    loads_df = df.groupBy(spark_partition_id()).agg(F.sum(weight).alias("load"))
    return estimate_rebalance_partitions(loads_df, min_load)


def rebalance_if_skewed(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if its partition row counts are skewed. Counting reads almost no data."""
    num_partitions = estimate_partitions_by_weight(df, lit(1), LEAST_TASK_ROWS)
    return df.repartition(num_partitions) if num_partitions else df
