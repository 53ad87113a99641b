"""Tests for the analytics package. All counts and misspellings are synthetic."""

import random
import statistics
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tallyhouse.analytics import queries, series
from tallyhouse.analytics.coverage import adjusted_index
from tallyhouse.analytics.exploration import seasonality
from tallyhouse.analytics.report import (
    ROW_ANALYSES,
    get_report_folder,
    write_analysis_report,
)
from tallyhouse.analytics.spellings import canonicalize_spellings
from tallyhouse.catalog import load_equivalent_sql
from tallyhouse.schema import GRAIN, MONTHLY_SCHEMA, OFFENCE_LEVELS, SILVER_SCHEMA
from tallyhouse.sources.lake import latest_silver, read_monthly_table
from tests.compare import assert_matches_sql, run_sql
from tests.samples import (
    make_df,
    monthly_row,
    get_physical_plan,
    rows_of,
    silver_series,
)


@pytest.mark.parametrize(
    "query, column",
    [
        (queries.totals_by_month, "mes"),
        (queries.top_types, "total"),
        (queries.top_municipalities, "total"),
        (queries.rank_states, "total"),
        (queries.pareto_states, "position"),
    ],
)
def test_chart_queries_are_sorted_for_plotting(spark, awkward_archive, query, column):
    values = [row[column] for row in query(spark, awkward_archive).collect()]
    assert len(values) > 5 and values == sorted(values)


def test_seasonality_is_null_when_counts_sum_to_zero():
    rows = [monthly_row(1, incidencia=1), monthly_row(2, incidencia=-1)]
    assert rows_of(seasonality(make_df(rows, MONTHLY_SCHEMA))) == [
        ("Robo", 0, *[None] * 12)
    ]


def test_report_writes_all_tables_and_rerun_overwrites_them(spark, tmp_path):
    for state in ("Norte", "Sur"):
        monthly_df = make_df([monthly_row(entidad=state)], MONTHLY_SCHEMA)
        summary_df = write_analysis_report(monthly_df, str(tmp_path))
    assert rows_of(summary_df) == [
        (1, "Sur", "Robo", "El patrimonio", 1, None, 100, 100)
    ]
    tables = get_report_folder(spark, str(tmp_path)).read()
    assert len(tables) == 16 and rows_of(tables["state_ranking"]) == [(1, "Sur", 1)]


def test_report_stats_from_shared_frequencies_match_row_level_sql(
    spark, awkward_archive, tmp_path
):
    write_analysis_report(read_monthly_table(spark, awkward_archive), str(tmp_path))
    tables = get_report_folder(spark, str(tmp_path)).read()
    assert_matches_sql(tables["description"], "monthly_describe", awkward_archive)
    assert_matches_sql(tables["histogram"], "incidence_histogram", awkward_archive)
    assert_matches_sql(tables["box_stats"], "incidence_box_stats", awkward_archive)
    assert_matches_sql(tables["data_quality"], "monthly_data_quality", awkward_archive)


def test_peak_month_aggregates_across_month_name_variants(tmp_path):
    rows = [monthly_row(1), monthly_row(2), monthly_row(2, mes_nombre="FEBRERO")]
    assert (
        write_analysis_report(make_df(rows, MONTHLY_SCHEMA), str(tmp_path))
        .first()
        .peak_month
        == 2
    )


def test_canonicalization_merges_spellings_and_preserves_rows():
    names = ["Yucatán ", "Yucatán ", "YUCATAN", "Yucatßn", "Norte", None]
    canonical_df = canonicalize_spellings(
        make_df([monthly_row(entidad=name) for name in names], MONTHLY_SCHEMA),
        ["entidad"],
    )
    assert canonical_df.columns == MONTHLY_SCHEMA.names
    assert rows_of(canonical_df, "entidad") == [
        (None,),
        ("Norte",),
        *[("Yucatán",)] * 4,
    ]


def test_non_latin_names_stay_distinct_from_each_other_and_from_blanks():
    names = ["北部", "北部 ", "Север", " "]
    canonical_df = canonicalize_spellings(
        make_df([monthly_row(entidad=name) for name in names], MONTHLY_SCHEMA),
        ["entidad"],
    )
    assert rows_of(canonical_df, "entidad") == [("",), ("Север",), ("北部",), ("北部",)]


class TestSeries:
    def test_gaps_span_year_boundaries_and_zero_counts_as_reported(self):
        rows = silver_series([None, *[0] * 9, None, None, None, 3, None])
        gaps_df = series.find_reporting_gaps(make_df(rows, SILVER_SCHEMA))
        assert rows_of(gaps_df) == [(1001, 2020, 11, 2021, 1, 3)]

    def test_totals_do_not_carry_over_missing_year(self):
        silver_df = make_df(silver_series([5, *[None] * 23, 7]), SILVER_SCHEMA)
        assert rows_of(series.year_over_year(silver_df), "prior_total") == [
            (None,),
            (None,),
        ]
        assert rows_of(series.rolling_years(silver_df), "rolling_total") == [(5,), (7,)]

    @pytest.mark.parametrize("offset", [0, 10**15])
    def test_z_score_of_exactly_three_is_not_a_spike(self, offset):
        # The baseline has mean 10 and standard deviation 2.
        baseline = [offset + count for count in (8, 8, 8, 10, 12, 12, 12)]
        rows = [
            row
            for n in (16, 17)
            for row in silver_series([*baseline, offset + n], code=n)
        ]
        spikes_df = series.spikes(make_df(rows, SILVER_SCHEMA))
        assert rows_of(spikes_df, "clave_municipio", "z_score") == [(17, 3.5)]

    def test_single_pass_outlier_trimming_matches_iterative_trimming(self):
        def trim_outliers(values):
            if len(values) == 1:
                return values
            exact_values = list(map(Fraction, values))
            mean = statistics.mean(exact_values)
            variance = max(1, statistics.variance(exact_values))
            inliers = [
                n for n in values if n <= mean or (n - mean) ** 2 <= 9 * variance
            ]
            return values if inliers == values else trim_outliers(inliers)

        rng = random.Random(0)
        counts = [
            [int(rng.paretovariate(0.7)) for _ in range(size)] for size in range(1, 100)
        ]
        rows = [
            row
            for code, values in enumerate(counts)
            for row in silver_series(values, code=code)
        ]
        actual_df = series.baselines_without_spikes(make_df(rows, SILVER_SCHEMA))
        expected = [
            (code, len(inliers), max(inliers))
            for code, inliers in enumerate(map(trim_outliers, counts))
        ]
        assert (
            rows_of(actual_df, "clave_municipio", "months_kept", "baseline_max")
            == expected
        )


class TestCoverageIndex:
    def assert_is_fitted(self, actual_df, archive, iterations):
        """Compare with a pandas reference fit per municipality, without grouping into cohorts."""
        series_pdf = (
            run_sql(load_equivalent_sql("pair_series"), archive)
            .to_pandas()
            .assign(fitted=1.0)
        )
        period_keys = ["tipo_delito", "anio", "mes"]
        for keys in [["tipo_delito", "clave_municipio"], period_keys] * iterations:
            sums = series_pdf.groupby(keys)[["total", "fitted"]].transform("sum")
            series_pdf["fitted"] = (sums.total / sums.fitted.replace(0, np.nan)).fillna(
                0
            )
        expected = series_pdf.groupby(period_keys).agg(
            total=("total", "sum"),
            municipalities=("total", "size"),
            adjusted_index=("fitted", "max"),
        )
        expected.adjusted_index /= expected.groupby(
            "tipo_delito"
        ).adjusted_index.transform("mean")
        actual_df = actual_df.toPandas().set_index(period_keys).sort_index()
        pd.testing.assert_frame_equal(actual_df, expected.fillna(0), rtol=1e-9)

    def test_index_is_unchanged_when_large_municipality_starts_reporting(self):
        rows = silver_series([2, 2, 2, 2]) + silver_series([None, 90, 90, 90], code=2)
        rows += silver_series([0, 0], tipo_delito="Sin casos")
        indexes = adjusted_index(make_df(rows, SILVER_SCHEMA)).toPandas().adjusted_index
        assert sorted(indexes) == pytest.approx([0, 0, 1, 1, 1, 1])


class TestEstimates:
    def test_cardinalities_are_within_five_percent(self, spark, archive):
        silver_pdf = run_sql("FROM silver_counts", archive).to_pandas()
        keys = {
            "municipalities": ["clave_municipio"],
            "offence_classes": OFFENCE_LEVELS,
            "series": ["clave_municipio", *OFFENCE_LEVELS],
            "cells": GRAIN,
        }
        snapshots = {
            "ALL": silver_pdf,
            **dict(list(silver_pdf.groupby("_ingestion_date"))),
        }
        for row in queries.approx_catalog_cardinality(spark, archive).collect():
            snapshot_pdf = snapshots.pop(row.ingestion_date)
            assert row.row_count == len(snapshot_pdf)
            for name, columns in keys.items():
                exact_count = len(snapshot_pdf.drop_duplicates(list(columns)))
                assert row[name] == pytest.approx(exact_count, rel=0.05, abs=2)
        assert not snapshots

    def test_quantile_rank_error_is_within_half_a_percent(self, spark, archive):
        silver_pdf = (
            run_sql(load_equivalent_sql("latest_silver"), archive)
            .to_pandas()
            .query("cantidad > 0")
        )
        groups = dict(list(silver_pdf.groupby(["tipo_delito", "anio"]).cantidad))
        for offence_type, year, n, *estimates in queries.approx_count_quantiles(
            spark, archive
        ).collect():
            counts = groups.pop((offence_type, year))
            assert n == len(counts) and estimates == sorted(estimates)
            for quantile, value in zip((0.25, 0.5, 0.75, 0.99), estimates):
                assert (counts == value).any()
                assert (counts < value).sum() <= (quantile + 0.005) * n + 1
                assert (counts <= value).sum() >= (quantile - 0.005) * n - 1
        assert not groups


def test_report_groups_full_rows_only_for_duplicate_hashes():
    rows = [monthly_row(incidencia=count) for count in (1, 1, 1, 2, 3)]
    quality_df = ROW_ANALYSES["data_quality"](make_df(rows, MONTHLY_SCHEMA))
    assert rows_of(quality_df, "row_count", "duplicate_rows") == [(5, 2)]
    plan = get_physical_plan(quality_df)
    assert plan.rindex("HashAggregate(keys=[anio") < plan.rindex("BroadcastHashJoin")
