"""Running totals over window partitions too large for a single task.

A window function sorts each partition in one task, or the whole table if it is unpartitioned.
Here the rows are range-partitioned into blocks whose running totals are computed in parallel, each
offset by the sum of the preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, struct

from tallyhouse.functions.columns import ColumnLike
from tallyhouse.sources.scratch import pin, materialize_with_metric

ONE_TASK_ROWS = 100_000


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[ColumnLike],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of non-null ``measures``. The ordering must have no ties.

    For each measure, column ``NAME`` is its sum up to and including the current row, and
    ``NAME_overall`` is its partition total. A constant measure of 1 produces row numbers.
    """
    df, row_count = materialize_with_metric(df, count("*"))
    if row_count <= ONE_TASK_ROWS:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return df.select(
            "*",
            *(
                F.sum(col).over(_cumulative_window(window)).alias(name)
                for name, col in measures.items()
            ),
            *(
                F.sum(col).over(_unbounded_window(window)).alias(f"{name}_overall")
                for name, col in measures.items()
            ),
        )
    # Range boundaries are sampled, so materialize the blocks to keep them stable for both passes.
    partitioned_df = df.repartitionByRange(*partition_by, *order_by)
    blocks_df = pin(partitioned_df.withColumn("_block", spark_partition_id()))
    return with_running_totals_by_block(
        blocks_df, measures, "_block", order_by, partition_by
    ).drop("_block")


def with_running_totals_by_block(
    df: DataFrame,
    measures: Mapping[str, Column],
    block_column: str,
    order_by: Sequence[ColumnLike],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals ordered first by ``block_column``. Each block must fit in one task."""
    # A struct join key is null-safe: it matches even when some of its fields are null.
    join_key = struct(*partition_by, block_column).alias("_key")
    block_totals_df = df.groupBy(*partition_by, block_column).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    block_window = Window.partitionBy(*partition_by).orderBy(block_column)
    offsets_df = block_totals_df.select(
        join_key,
        *(
            (F.sum(name).over(_cumulative_window(block_window)) - F.col(name)).alias(
                name
            )
            for name in measures
        ),
        *(
            F.sum(name).over(_unbounded_window(block_window)).alias(f"{name}_overall")
            for name in measures
        ),
    )
    row_window = _cumulative_window(Window.partitionBy("_key").orderBy(*order_by))
    running_totals = {
        name: F.col(name) + F.sum(measure).over(row_window)
        for name, measure in measures.items()
    }
    # Force a shuffle hash join regardless of size estimates, so the window reuses its shuffle.
    joined_df = df.select("*", join_key).join(offsets_df.hint("shuffle_hash"), "_key")
    return joined_df.withColumns(running_totals).drop("_key")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
