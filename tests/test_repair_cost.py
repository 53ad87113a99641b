"""Tests for the shuffle and disk usage of repairs, using synthetic data."""

from unittest.mock import Mock

import pytest
from tallyhouse.operators.joins import KeyBloomFilter
from tallyhouse.schema import BRONZE_SCHEMA, SILVER_SCHEMA
from tallyhouse.session import shuffles_released
from tests.samples import bronze_row, layer, rows_of


@pytest.mark.parametrize("words, most", [(2**21, 100), (1, 1000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, limit, words, most
):
    limit("operators.joins.FILTER_WORDS", words)
    df = spark.range(1000).selectExpr("int(id) AS id")
    candidate_rows, unmatched_rows = map(
        rows_of, KeyBloomFilter(spark.range(100)).split(df)
    )
    assert (
        candidate_rows[:100] == [(key,) for key in range(100)]
        and len(candidate_rows) <= most
    )
    assert sorted(candidate_rows + unmatched_rows) == rows_of(df)


@pytest.mark.parametrize("long_step, collections", [(0, 1), (3600, 0)])
def test_shuffle_cleanup_runs_only_after_long_steps(limit, long_step, collections):
    limit("session.LONG_STEP_SECONDS", long_step)
    with shuffles_released(session := Mock()):
        pass
    assert session._jvm.System.gc.call_count == collections
