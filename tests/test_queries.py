"""Compare named queries with their reference SQL on sample, edge-case and empty tables."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import get_named_queries, find_sql_files
from tallyhouse.sources.scratch import pin, stored
from tests.compare import PARTIAL_SQL_REFERENCES

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if name in find_sql_files() or name in PARTIAL_SQL_REFERENCES
]

QUERIES_REQUIRING_SNAPSHOT = {
    "latest_snapshot",
    "scan_csv_lenient",
    "scan_csv_year",
    "scan_csv_inferred",
    "raw_first_look",
    "bronze_extra_columns",
    "profile_raw",
    "raw_to_bronze",
    "csv_to_monthly",
    "lakehouse_refresh",
    "silver_to_vault",
    "validate_vault",
    "vault_to_state_mart",
    "vault_row_counts",
    "vault_null_keys",
    "vault_duplicate_keys",
    "vault_referential_integrity",
    "vault_total_reconciliation",
}

# The reference SQL is driven by silver's dates, so it cannot give expected results for empty input.
EMPTY_INPUT_ROW_COUNTS = {"quality_suite": 10, "validate_silver": 5}


def submit_parallel_checks(request, test_func, check):
    """Run ``check`` concurrently for a test's selected cases; one small query leaves most cores idle."""
    cases = (
        item
        for item in request.session.items
        if getattr(item, "function", None) is test_func
    )
    query_names = dict.fromkeys(case.callspec.params["name"] for case in cases)
    with ThreadPoolExecutor(3) as pool:
        return {name: pool.submit(check, name) for name in query_names}


@pytest.mark.parametrize("keep", [pin, stored])
def test_plans_are_validated_before_materialization(spark, watched_plans, keep):
    with pytest.raises(AssertionError):
        keep(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def test_every_query_has_a_docstring():
    assert all(inspect.getdoc(query) for query in QUERIES.values())
