"""Tests for the models, using brute-force references, holdout years and synthetic data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.catalog import load_equivalent_sql
from tallyhouse.models import queries
from tallyhouse.models.forecast import forecast_year
from tallyhouse.models.rising import predict_increases
from tallyhouse.models.risk import score_commercial_risk
from tallyhouse.models.segments import cluster_risk_profiles
from tallyhouse.schema import MONTHLY_SCHEMA, SILVER_SCHEMA
from tallyhouse.sources.lake import latest_silver, read_monthly_table
from tallyhouse.sources.scratch import materialize_with_metric
from tests.compare import run_sql
from tests.samples import make_df, monthly_row, rows_of, silver_series


def build_totals_matrix(archive, pivot_column):
    """Sum positive counts by municipality, with one column per value of ``pivot_column``."""
    counts_pdf = run_sql(
        "FROM monthly_counts WHERE incidencia > 0", archive
    ).to_pandas()
    return counts_pdf.pivot_table(
        "incidencia", "cvegeo", pivot_column, "sum", fill_value=0
    )


def perturb_future_data(silver_df):
    perturbed_count = when(col("anio") > 2024, col("mes") * 9).otherwise(
        col("cantidad")
    )
    return silver_df.where("anio <= 2024 OR mes > 3").withColumn(
        "cantidad", perturbed_count
    )


def test_similar_municipalities_match_exact_top_five_within_tolerance(spark, archive):
    totals = build_totals_matrix(archive, "tipo_delito")
    unit_vectors = totals.div(np.linalg.norm(totals, axis=1), axis=0)
    similarity_matrix = unit_vectors @ unit_vectors.T
    result_pdf = (
        queries.similar_municipalities(spark, archive)
        .toPandas()
        .sort_values("position")
    )
    assert set(result_pdf.cvegeo) == set(totals.index)
    for code, neighbours in result_pdf.groupby("cvegeo"):
        exact_similarities = similarity_matrix[code].drop(code)
        assert (
            list(neighbours.position) == [1, 2, 3, 4, 5]
            and neighbours.peer_cvegeo.is_unique
        )
        assert neighbours.similarity.is_monotonic_decreasing
        np.testing.assert_allclose(
            neighbours.similarity,
            exact_similarities[neighbours.peer_cvegeo],
            atol=1e-12,
        )
        assert (
            neighbours.similarity.min() >= exact_similarities.nlargest(5).min() - 0.01
        )


class TestClusters:
    def test_distances_are_to_nearest_unweighted_centroid(self, spark, archive):
        totals = build_totals_matrix(archive, "bien_juridico")
        shares = totals.div(totals.sum(axis=1), axis=0)
        result_pdf = queries.cluster_municipalities(spark, archive).toPandas()
        result_pdf = result_pdf.set_index("cvegeo").sort_index()
        assert result_pdf.total.equals(totals.sum(axis=1)) and set(
            result_pdf.cluster
        ) == set(range(6))

        centroids = shares.groupby(result_pdf.cluster).mean().to_numpy()
        distances = np.linalg.norm(shares.to_numpy()[:, None] - centroids, axis=2)
        assigned_distances = distances[range(len(result_pdf)), result_pdf.cluster]
        np.testing.assert_allclose(result_pdf.distance, assigned_distances, atol=1e-6)
        assert (distances.argmin(axis=1) == result_pdf.cluster).mean() >= 0.95
        assert (result_pdf.distance**2).sum() <= (
            (shares - shares.mean()) ** 2
        ).to_numpy().sum() / 2

    def test_identical_profiles_share_cluster_with_fewer_than_six_profiles(self):
        municipalities = [
            ("a", "La vida", 1),
            ("b", "La vida", 50),
            ("c", "La familia", 1),
        ]
        rows = [
            monthly_row(cvegeo=c, bien_juridico=b, incidencia=n)
            for c, b, n in municipalities
        ]
        a, b, c = rows_of(
            cluster_risk_profiles(make_df(rows, MONTHLY_SCHEMA)),
            "cvegeo",
            "cluster",
            "distance",
        )
        assert a[1] == b[1] != c[1] and a[2] == b[2] == c[2] == 0

    @pytest.mark.parametrize("kinds", [1, 3, 7])
    def test_clusters_few_profiles_with_many_categories(self, kinds):
        rows = [
            monthly_row(
                cvegeo=f"{profile_id}{scale}",
                bien_juridico=f"b{category_id}",
                incidencia=scale,
            )
            for profile_id in range(kinds)
            for scale in (1, 2, 3, 4)
            for category_id in range(profile_id, 30, kinds)
        ]
        assignments = rows_of(
            cluster_risk_profiles(make_df(rows, MONTHLY_SCHEMA)), "cvegeo", "cluster"
        )
        assert len(assignments) == 4 * kinds
        assert len({(code[0], cluster) for code, cluster in assignments}) == kinds
        assert {cluster for _, cluster in assignments} == set(range(min(kinds, 6)))

    def test_separates_groups_that_differ_only_in_rarest_categories(self):
        shared_counts = [(f"b{category_id}", 900) for category_id in range(256)]
        rows = [
            monthly_row(
                cvegeo=f"{group}{member}", bien_juridico=category, incidencia=count
            )
            for group in range(6)
            for member in range(3)
            for category, count in [*shared_counts, (f"own{group}", 800 + member)]
        ]
        assignments = rows_of(
            cluster_risk_profiles(make_df(rows, MONTHLY_SCHEMA)), "cvegeo", "cluster"
        )
        assert len({(code[0], cluster) for code, cluster in assignments}) == 6
        assert len({cluster for _, cluster in assignments}) == 6


class TestForecast:

    @pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
    def test_outperforms_seasonal_naive_baseline(self, spark, data_root, size):
        result_pdf = (
            queries.forecast_municipal_counts(spark, str(data_root / size))
            .toPandas()
            .dropna()
        )
        model_error, baseline_error = (
            (result_pdf[name] - result_pdf.actual).abs().sum()
            for name in ("forecast", "prior")
        )
        assert len(result_pdf) >= 1000 and model_error <= 0.92 * baseline_error

    def test_no_data_leakage_from_forecast_year(self, spark, sample_archive):
        silver_df = latest_silver(spark, sample_archive)
        original_df, perturbed_df = (
            forecast_year(df, 2025)
            for df in (silver_df, perturb_future_data(silver_df))
        )
        assert rows_of(original_df.drop("actual")) == rows_of(
            perturbed_df.drop("actual")
        )

    def test_is_robust_to_outlier_month_and_earlier_outlier_year(self):
        counts = [10**9] * 12 + [10] * 22 + [10**9, 10]
        forecasts_df = forecast_year(
            make_df(silver_series(counts, 2022), SILVER_SCHEMA), 2025
        )
        assert all(
            9 < forecast < 18 for (forecast,) in rows_of(forecasts_df, "forecast")
        )

    def test_single_month_is_carried_forward(self):
        forecasts_df = forecast_year(
            make_df(silver_series([4], 2024), SILVER_SCHEMA), 2025
        )
        assert rows_of(forecasts_df, "forecast") == [(4,)] * 12


class TestIncreasePrediction:
    def test_monthly_averages_and_labels_match_reference(self, spark, archive):
        monthly_pdf = run_sql(
            load_equivalent_sql("municipality_series"), archive
        ).to_pandas()
        monthly_avg = monthly_pdf.groupby(["anio", "clave_municipio"]).total.mean()
        expected = [
            (
                code,
                current_avg,
                (
                    monthly_avg[2025][code] > current_avg
                    if code in monthly_avg[2025]
                    else None
                ),
            )
            for code, current_avg in monthly_avg[2024].items()
        ]
        actual = rows_of(queries.predict_rising_municipalities(spark, archive))
        assert [
            (code, current_avg, label) for code, current_avg, _, label in actual
        ] == expected
        assert all(0 <= row[2] <= 1 for row in actual)

    def test_holdout_auc_meets_threshold(self, spark, data_root):
        result_pdf = queries.predict_rising_municipalities(
            spark, str(data_root / "sf0.1")
        ).toPandas()
        negative_scores, positive_scores = (
            scores.to_numpy() for _, scores in result_pdf.groupby("rose").score
        )
        assert min(len(negative_scores), len(positive_scores)) >= 200
        assert (
            1 + np.sign(positive_scores[:, None] - negative_scores).mean()
        ) / 2 >= 0.65

    def test_no_data_leakage_from_prediction_year(self, spark, sample_archive):
        silver_df = latest_silver(spark, sample_archive)
        original_df, perturbed_df = (
            predict_increases(df, 2024)
            for df in (silver_df, perturb_future_data(silver_df))
        )
        assert rows_of(original_df.drop("rose")) == rows_of(perturbed_df.drop("rose"))

    def test_scoring_works_in_session_with_observed_metrics(self, spark):
        materialize_with_metric(spark.range(1), F.count("*"))
        rising_rows = silver_series(list(range(48)), 2021, code=1)
        falling_rows = silver_series(list(range(48, 0, -1)), 2021, code=2)
        scored_df = predict_increases(
            make_df(rising_rows + falling_rows, SILVER_SCHEMA), 2024
        )
        (_, rising_score), (_, falling_score) = rows_of(
            scored_df, "clave_municipio", "score"
        )
        assert 0 <= falling_score < 0.5 < rising_score <= 1

    def test_score_defaults_to_one_half_without_history(self):
        scored_df = predict_increases(
            make_df(silver_series([4], 2024), SILVER_SCHEMA), 2024
        )
        assert rows_of(scored_df) == [(1001, 4, 0.5, None)]


class TestCommercialRisk:
    def test_site_and_freight_scores_reflect_relevant_offences_and_trend(self):
        offences = {
            "00001": ("Robo", "Robo de carga"),
            "00002": (" ROBO", "Robo en  comercio"),
            "00003": ("Desacato", None),
            "00004": ("Robo", "Robo de carga"),
        }
        monthly_rows = [
            monthly_row(
                cvegeo=code,
                tipo_delito=offence_type,
                subtipo_delito=subtype,
                incidencia=count,
            )
            for code, (offence_type, subtype) in offences.items()
            for count in (10, -1)
        ]
        silver_rows = silver_series([5] * 24, 2024, code=1)
        silver_rows += silver_series([5] * 12 + [10], 2024, code=4)
        risk_df = score_commercial_risk(
            make_df(monthly_rows, MONTHLY_SCHEMA), make_df(silver_rows, SILVER_SCHEMA)
        )
        columns = [
            "offences",
            "growth",
            "site_score",
            "freight_score",
            "tier",
            "confidence",
        ]
        assert rows_of(risk_df, "cvegeo", *columns) == [
            ("00001", 10, 1, 25, 50, 2, "high"),
            ("00002", 10, 1, 75, 25, 3, "low"),
            ("00003", 10, 1, 0, 0, 1, "low"),
            ("00004", 10, 1.5, 50, 75, 4, "medium"),
        ]

    def test_every_municipality_is_scored_once(self, spark, archive):
        counts_pdf = run_sql("FROM monthly_counts", archive).to_pandas()
        expected = counts_pdf.incidencia.clip(lower=0).groupby(counts_pdf.cvegeo).sum()
        result_pdf = (
            queries.commercial_risk_score(spark, archive).toPandas().set_index("cvegeo")
        )
        assert result_pdf.offences.sort_index().equals(expected)
        assert (
            result_pdf.filter(like="_score")
            .stack(future_stack=True)
            .between(0, 100)
            .all()
        )
        assert set(result_pdf.tier) == {1, 2, 3, 4, 5}

    def test_outlier_year_does_not_affect_scores(self, spark, sample_archive):
        monthly_df = read_monthly_table(spark, sample_archive)
        silver_df = latest_silver(spark, sample_archive)
        outlier_dfs = make_df([monthly_row(anio=2052)], MONTHLY_SCHEMA), make_df(
            silver_series([9], 2052), SILVER_SCHEMA
        )
        result_df = score_commercial_risk(
            monthly_df.union(outlier_dfs[0]), silver_df.union(outlier_dfs[1])
        )
        assert rows_of(result_df) == rows_of(
            score_commercial_risk(monthly_df, silver_df)
        )

    def test_scores_outperform_volume_baseline_on_holdout_year(self, spark, data_root):
        results = queries.commercial_risk_backtest(
            spark, str(data_root / "sf0.1")
        ).collect()
        assert len(results) == 3 and all(row.municipalities > 1000 for row in results)
        assert all(
            row.score_correlation > max(0.9, row.volume_correlation) for row in results
        )
