"""Tests that full-row duplicate detection stays exact while keeping rows per task bounded."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.operators.profile import duplicate_rows
from tests.samples import make_df, get_physical_plan, rows_of, shuffled_rows


@pytest.fixture
def pinned_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame checkpointed during a test, in order."""
    plans = []
    original_checkpoint = DataFrame.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", record_plan_and_checkpoint)
    return plans


def test_scan_tasks_do_not_aggregate_hashes_or_rows_before_shuffle(spark, pinned_plans):
    duplicates_df = duplicate_rows(
        spark.range(1000, numPartitions=1).selectExpr("id % 500 AS v")
    )
    for plan in (pinned_plans[0], get_physical_plan(duplicates_df)):
        assert "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning") :]
    assert rows_of(duplicates_df) == [(500,)]


@pytest.mark.parametrize("per_core", [2, 6])
def test_partition_count_scales_with_row_count(spark, limit, pinned_plans, per_core):
    limit("operators.profile.TASK_ROWS", 100)
    num_partitions = per_core * spark.sparkContext.defaultParallelism
    duplicates_df = duplicate_rows(
        spark.range(100 * num_partitions).selectExpr("id div 2 AS v")
    )
    for plan in (pinned_plans[0], get_physical_plan(duplicates_df)):
        assert re.findall(r"hashpartitioning\(.*, (\d+)\), (\w+)", plan) == [
            (str(num_partitions), "REPARTITION_BY_NUM")
        ]
    assert rows_of(duplicates_df) == [(50 * num_partitions,)]


def test_heavily_duplicated_rows_are_not_shuffled(spark):
    skewed_df = spark.range(100_000, numPartitions=4).selectExpr(
        "least(id div 2, 50) AS v"
    )
    with shuffled_rows() as shuffle_counts:
        assert rows_of(duplicate_rows(skewed_df)) == [(100_000 - 51,)]
    assert max(shuffle_counts) < 1000


def test_hash_collisions_do_not_merge_frequent_and_rare_rows(limit, setting):
    limit("operators.profile.MOST_MOVED_COPIES", 3)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [(1, None)] * 5 + [(None, 1)] * 2 + [(2, None), (None, 2), (2, None), (3, 3)]
    df = make_df(rows, "a int, b int").coalesce(2)
    assert rows_of(duplicate_rows(df)) == [(len(rows) - len(set(rows)),)]
