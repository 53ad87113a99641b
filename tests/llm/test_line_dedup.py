"""Tests for boilerplate line removal across synthetic sites."""

from pyspark.sql.functions import lit

from tallyhouse.llm.line_dedup import (
    drop_boilerplate,
    strip_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpus import documents, with_conflicting_columns
from tests.samples import rows_of

LONG_TEXT = "\n".join(f"line {number}\nMenu" for number in range(50_000))

# (doc_id, site, input text, expected text after removing lines found on at least three sites)
CASES = [
    (None, "a", "Menu\nown\nTwo sites", "own\nTwo sites"),
    (1, "b", "Two sites\n\n \tMenu\r\n \nmenu\n", "Two sites\n\n \nmenu\n"),
    (2, "c", "Menu\n\nMenu", ""),
    (3, None, "Two sites\nMenu", "Two sites"),
    (4, "a", "One site\nMenu", "One site"),
    (4, "a", "One site\nMenu", "One site"),
    (4, "a", "Other text\nOne site", "Other text\nOne site"),
    (5, "a", None, None),
    (6, "b", "", ""),
    (7, "c", LONG_TEXT, LONG_TEXT.replace("\nMenu", "")),
]


def edge_case_documents():
    ids, sites, texts, _ = map(list, zip(*CASES))
    return with_conflicting_columns(documents(texts, ids, sites))


def test_removes_only_lines_meeting_distinct_site_threshold():
    docs_df = edge_case_documents().withColumn("removed_lines", lit("replaced"))
    cleaned_df = strip_boilerplate(docs_df, min_sites=3)
    assert sorted(cleaned_df.columns) == sorted(docs_df.columns)
    actual = rows_of(cleaned_df, "doc_id", "text", "removed_lines", "line")
    assert [row[:2] for row in actual] == [(case[0], case[3]) for case in CASES]
    assert [row[2:] for row in actual[1:3]] == [([2], "line"), ([0, 2], "line")]


def test_drops_boilerplate_only_documents_with_broadcast_disabled(limit):
    limit("operators.joins.BROADCAST_BYTES", 0)
    docs_df = edge_case_documents()
    filtered_df = drop_boilerplate(docs_df, min_sites=3)
    assert filtered_df.columns == docs_df.columns
    assert rows_of(filtered_df, "doc_id", "text") == [
        (case[0], case[3]) for case in CASES if case[0] != 2
    ]


def test_site_counts_are_exact_near_threshold_and_approximate_elsewhere(spark):
    site_counts = [10, 2000, *range(2990, 3010), 5000]
    lines_df = spark.createDataFrame([(n,) for n in site_counts], "line_hash long")
    sites_df = lines_df.selectExpr(
        "line_hash", "explode(sequence(1, 2 * line_hash)) AS n"
    )
    occurrences_df = sites_df.selectExpr(
        "line_hash", "xxhash64(line_hash, n % line_hash) AS site_hash"
    )
    *near_threshold_rows, (line_hash, estimate, is_exact) = rows_of(
        find_boilerplate_lines(occurrences_df.repartition(5), 3000)
    )
    assert near_threshold_rows == [(n, n, True) for n in range(3000, 3010)]
    assert (line_hash, is_exact) == (5000, False) and abs(estimate - 5000) < 300


def test_empty_input_returns_no_rows():
    assert strip_boilerplate(documents([])).isEmpty()
