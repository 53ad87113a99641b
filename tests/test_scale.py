"""Scalability tests for physical plans and code paths used only for large inputs."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse.analytics import series
from tallyhouse.catalog import get_named_queries
from tallyhouse.operators.balance import rebalance_if_skewed
from tallyhouse.operators.months import pack_months
from tallyhouse.schema import SILVER_SCHEMA, YEAR_GRAIN
from tallyhouse.sources.lake import Archive
from tallyhouse.vault.build import build_vault
from tallyhouse.vault.model import LINK, SATELLITE, STATE_HUB
from tallyhouse.vault.validation import check_vault
from tests.compare import assert_matches_sql
from tests.samples import INGESTION_DATE, get_physical_plan, silver_row


@pytest.fixture(scope="module")
def sample(spark, sample_archive):
    return Archive(spark, sample_archive)


@pytest.mark.parametrize(
    "name",
    [
        "land_raw_files",
        "profile_raw",
        "raw_to_bronze",
        "bronze_extra_columns",
        "scan_csv_inferred",
        "stream_raw_to_bronze",
        "gold_offence_rates",
        "vault_to_state_mart",
        "monthly_describe",
        "box_outliers_by_type",
        "pivot_state_month",
        "pareto_municipalities",
        "municipality_risk_tiers",
        "offence_specialisation",
        "offence_hierarchy_totals",
    ],
)
def test_large_input_code_paths_match_sql(spark, awkward_archive, setting, limit, name):
    limit("operators.joins.BROADCAST_BYTES", 0)
    limit("operators.running.ONE_TASK_ROWS", 0)
    limit("operators.balance.LEAST_TASK_ROWS", 1)
    limit("operators.components.TASK_EDGES", 1)
    limit("sources.raw.BLOCK_BYTES", 300)
    limit("streaming.loads.LEAST_TASK_BYTES", 1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_matches_sql(
        get_named_queries()[name](spark, awkward_archive), name, awkward_archive
    )


@pytest.mark.parametrize(
    "analysis",
    [
        series.year_over_year,
        series.rolling_years,
        series.spikes,
        series.baselines_without_spikes,
    ],
)
def test_series_queries_prune_scans_and_shuffle_only_before_explode(
    sample, setting, analysis
):
    setting("spark.sql.maxMetadataStringLength", "2000")
    plan = get_physical_plan(analysis(sample.silver.latest()))
    plan_after_explode, _ = plan.split("Generate explode")
    assert "Exchange" not in plan_after_explode
    assert re.search(r"PushedFilters: .*EqualTo\(_ingestion_date,.*cantidad,0", plan)
    assert "modalidad" not in plan


def test_pack_months_reduces_row_count_about_twelvefold(sample):
    silver_df = sample.silver.latest()
    assert pack_months(silver_df, YEAR_GRAIN, {}).count() < silver_df.count() / 11


def test_only_skewed_scans_are_rebalanced(spark):
    cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(1_000_000, numPartitions=cores)
    assert rebalance_if_skewed(balanced_df) is balanced_df
    if cores > 2:
        assert "RoundRobinPartitioning" in get_physical_plan(
            rebalance_if_skewed(balanced_df.coalesce(1))
        )


def test_only_link_and_satellite_rescan_silver_after_shared_hub_scan(sample):
    vault = build_vault(sample.silver.latest())
    scan_counts = {
        name: get_physical_plan(df).count("FileScan") for name, df in vault.items()
    }
    assert {name: count for name, count in scan_counts.items() if count} == {
        LINK: 1,
        SATELLITE: 1,
    }


def test_skewed_duplicates_are_rebalanced_before_satellite_hashing(spark, sample):
    silver_df = sample.silver.latest()
    cores = spark.sparkContext.defaultParallelism
    duplicates_df = silver_df.limit(1).withColumn(
        "n", expr(f"explode(sequence(1, {silver_df.count() // 2}))")
    )
    skewed_df = silver_df.repartition(2 * cores).union(duplicates_df.drop("n"))
    partition_counts_df = (
        build_vault(skewed_df)[SATELLITE].groupBy(spark_partition_id()).count()
    )
    row_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(row_counts) == skewed_df.count() and max(row_counts) <= 2 * max(
        5000, sum(row_counts) / cores
    )


def test_validation_scans_the_link_once(sample, lake):
    silver_df = sample.silver.latest().limit(5)
    plan = get_physical_plan(
        check_vault(lake.vault.write(INGESTION_DATE, build_vault(silver_df)), silver_df)
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*delito_hashkey", plan)) == len(
        ["hub", "link"]
    )
