"""Tests for the generic operators, using reference implementations and hand-computed results."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, xxhash64

from tallyhouse.errors import SchemaMismatch
from tallyhouse.operators import distribution, joins, profile, ranking, reshape
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.months import aggregate_by_month
from tallyhouse.operators.neighbours import find_nearest_by_cosine
from tallyhouse.operators.running import with_running_totals
from tests.samples import make_df, get_physical_plan, rows_of


def values(*numbers):
    return make_df([(number,) for number in numbers], "v bigint")


def groups(*totals):
    return make_df(list(zip("abcdef", totals)), "name string, v bigint")


class TestReshape:
    def test_normalize_headers_handles_dots(self):
        df = make_df([(1, 2)], "a int, b int").toDF("Año", "Cve. Municipio")
        assert reshape.normalize_headers(df).columns == ["ano", "cve_municipio"]

    def test_normalize_headers_reports_colliding_and_empty_names(self):
        df = make_df([], "a int, b int, c int, d int").toDF("Año", "ano", "%", "mes")
        with pytest.raises(SchemaMismatch, match=r"\['Año', 'ano', '%'\]"):
            reshape.normalize_headers(df)

    def test_require_columns_reports_all_missing_columns(self):
        with pytest.raises(SchemaMismatch, match="z, a"):
            reshape.require_columns(values(), ["z", "v", "a"])

    def test_split_invalid_assigns_each_row_to_exactly_one_output(self):
        valid_df, invalid_df = reshape.split_invalid(values(0, 3, -1, None), "v")
        assert (rows_of(valid_df), rows_of(invalid_df)) == (
            [(0,), (3,)],
            [(None,), (-1,)],
        )

    def test_outer_join_all_matches_null_keys(self):
        left_df = make_df([(None, 1), (2, 2)], "k int, a int")
        right_df = make_df([(None, 3)], "k int, b int")
        assert rows_of(reshape.outer_join_all([left_df, right_df], ["k"])) == [
            (None, 1, 3),
            (2, 2, None),
        ]


@settings(max_examples=6)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.sampled_from([None, -128, -11, 0, 1, 2, 12, 13, 24, 127]),
            st.none() | st.integers(-5, 5),
        ),
        min_size=30,
    )
)
def test_aggregate_by_month_matches_group_by(rows):
    df = make_df(rows, "k string, mes tinyint, v bigint")
    aggregates = {"s": ("sum", "v"), "m": ("min", "v"), "n": ("count", lit(1))}
    expected_df = df.groupBy("k", "mes").agg(F.sum("v"), F.min("v"), F.count("*"))
    assert rows_of(aggregate_by_month(df, ["k"], aggregates, ["k"])) == rows_of(
        expected_df
    )


class TestJoins:
    @pytest.fixture
    def facts(self, spark):
        key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 != 1 THEN id END AS k"
        return spark.range(6000, numPartitions=12).selectExpr(key_expr, "id % 2 AS v")

    @pytest.fixture
    def dimension(self, spark):
        return spark.range(3000).selectExpr("id AS k", "string(id) AS label")

    @pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
    def test_large_dimension_joins_correctly_without_broadcast(
        self, facts, dimension, how, limit
    ):
        limit("operators.joins.BROADCAST_BYTES", 1000)
        joined_df = joins.lookup_join(facts, dimension, ["k"], how)
        assert rows_of(joined_df) == rows_of(facts.join(dimension, "k", how))
        assert "Broadcast" not in get_physical_plan(joined_df)

    def test_small_dimension_avoids_shuffling_facts(self, facts, dimension):
        assert "Exchange hashpartitioning" not in get_physical_plan(
            joins.lookup_join(facts, dimension, ["k"])
        )

    def test_salted_join_spreads_skewed_key_across_partitions(
        self, facts, dimension, setting
    ):
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
        joined_df = joins.salted_join(facts, dimension, ["k"])
        partition_counts_df = (
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert max(count for _, count in rows_of(partition_counts_df)) < 1500

    def test_salted_join_handles_empty_and_single_key_facts(self, facts, dimension):
        assert joins.salted_join(facts.filter("v = 2"), dimension, ["k"]).isEmpty()
        assert (
            joins.salted_join(facts.filter("k = 7"), dimension, ["k"]).count() == 2001
        )

    def test_salted_join_matches_hot_key_when_key_types_differ(self, facts, dimension):
        int_key_df = facts.withColumn("k", col("k").cast("int"))
        assert (
            joins.salted_join(int_key_df, dimension, ["k"]).filter("k = 7").count()
            == 2001
        )

    def test_size_estimate_uses_uncompressed_string_length(self):
        df = make_df([("x" * 1000, [1])] * 50, "s string, a array<int>")
        assert df.agg(joins.estimate_size_in_bytes(df)).first()[0] > 50_000

    def test_null_key_is_orphan_even_if_parent_has_null_key(self):
        orphans_df = joins.find_orphan_keys(
            values(1, 2, 2, None), values(1, 1, 3, None), ["v"]
        )
        assert rows_of(orphans_df) == [(None, 1), (2, 2)]


class TestRanking:
    @pytest.mark.parametrize("one_task_rows", [10, 10_000])
    def test_running_totals_match_reference(self, setting, limit, one_task_rows):
        limit("operators.running.ONE_TASK_ROWS", one_task_rows)
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
        rng = random.Random(0)
        rows = [
            (rng.choice([None, "a", "a", "b"]), position, rng.randint(-5, 9))
            for position in range(900)
        ]
        df = make_df(rows, "g string, at int, v bigint")
        result_df = with_running_totals(df, {"run": col("v")}, [desc("at")], ["g"])

        expected = {}
        for group in (None, "a", "b"):
            positions, amounts = zip(
                *(row[1:] for row in reversed(rows) if row[0] == group)
            )
            expected |= {
                position: (cumsum, sum(amounts))
                for position, cumsum in zip(positions, accumulate(amounts))
            }
        assert {
            row.at: (row.run, row.run_overall) for row in result_df.collect()
        } == expected

    def test_large_input_is_numbered_across_multiple_partitions(
        self, spark, setting, limit
    ):
        limit("operators.running.ONE_TASK_ROWS", 10)
        setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
        numbered_df = with_running_totals(spark.range(1000), {"n": lit(1)}, ["id"])
        rows = numbered_df.withColumn("task", spark_partition_id()).collect()
        assert all(row.n == row.id + 1 and row.n_overall == 1000 for row in rows)
        assert len({row.task for row in rows}) > 2

    @pytest.mark.parametrize(
        "totals, shares, cutoff",
        [
            ((50, 30, 20), [50, 80, 100], 3),
            ((40, 40, 20), [40, 80, 100], 3),
            ((90, 10), [90, 100], 1),
            ((5, -5), [None, None], 1),
            ((-1, -9), [10, 100], 2),
        ],
    )
    def test_pareto(self, totals, shares, cutoff):
        curve_df = ranking.compute_pareto_curve(groups(*totals), ["name"], "v")
        assert rows_of(curve_df, "name", "pct_acum") == list(zip("abc", shares))
        assert rows_of(ranking.compute_pareto_cutoff(curve_df)) == [
            (len(totals), cutoff)
        ]

    def test_pareto_cutoff_is_exact_beyond_double_precision(self):
        curve_df = ranking.compute_pareto_curve(
            groups(8 * 10**17 + 1, 2 * 10**17), ["name"], "v"
        )
        assert ranking.compute_pareto_cutoff(curve_df).first().cutoff == 1

    def test_filter_top_groups_breaks_ties_by_smallest_key(self):
        assert rows_of(
            ranking.filter_top_groups(groups(1, 5, 5), ["name"], "v", 1)
        ) == [("b", 5)]

    def test_nulls_sort_last(self):
        assert ranking.sort_rows(values(2, None, 1), ["v"]).collect() == [
            (1,),
            (2,),
            (None,),
        ]


class TestDistribution:
    def test_box_stats(self):
        stats_df = distribution.box_stats(values(1, 2, 3, 10), "v")
        assert rows_of(stats_df) == [(4, 1.75, 2.5, 4.75, 1, 3, 1)]

    def test_describe_handles_single_value_and_all_null_columns(self):
        stats_df = distribution.describe(values(4), {"one": "v", "none": lit(None)})
        assert rows_of(stats_df) == [
            ("none", 0, *[None] * 7),
            ("one", 1, 4, None, 4, 4, 4, 4, 4),
        ]

    def test_equal_values_produce_single_bin(self):
        assert rows_of(distribution.histogram(values(5, 5), "v")) == [(1, 5, 5, 2)]

    def test_bin_edges_are_exact_for_large_values(self):
        edge = 29 * 10**16
        bins_df = distribution.histogram(values(0, edge - 1, edge, 10**18), "v")
        assert rows_of(bins_df, "bin") == [(1,), (29,), (30,), (100,)]

    def test_equal_values_share_a_tier(self):
        tiers_df = distribution.with_percentile_tiers(values(0, 0, 0, 1, 9), "v")
        assert rows_of(tiers_df) == [(0, 0, 1)] * 3 + [(1, 60, 4), (9, 80, 5)]


class TestProfile:
    def test_three_identical_rows_count_as_two_duplicates_and_one_duplicate_key(self):
        df = values(None, None, None, 1)
        assert rows_of(profile.duplicate_rows(df)) == [(2,)]
        assert rows_of(profile.duplicate_keys(df, ["v"])) == [(None, 3)]

    def test_profiles_columns_with_special_characters_in_names(self):
        df = groups(1, 1, None).toDF("Cve. Municipio", "a`b")
        assert rows_of(profile.profile_table_with_cardinality(df)) == [
            ("Cve. Municipio", 1, "string", 3, 0, 3),
            ("a`b", 2, "bigint", 3, 1, 1),
        ]


@pytest.mark.parametrize("task_edges", [100, 10_000])
def test_connected_components_handles_chain_star_and_self_loop(
    setting, limit, task_edges
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    limit("operators.components.TASK_EDGES", task_edges)
    chain_nodes = random.Random(0).sample(range(-3000, 60), 3060)
    star_edges = [(500, leaf) for leaf in range(100, 300)]
    edges_df = make_df(
        [*pairwise(chain_nodes), *star_edges, *star_edges, (900, 900)],
        "a bigint, b bigint",
    )
    expected = [(node, -3000) for node in range(-2999, 60)]
    expected += [(node, 100) for node in [*range(101, 300), 500]]
    assert rows_of(connected_components(edges_df)) == expected


class TestNeighbours:
    def search(self, matrix, k, **options):
        entries = [
            (int(i), f"f{j}", float(matrix[i, j])) for i, j in zip(*matrix.nonzero())
        ]
        neighbours_df = find_nearest_by_cosine(
            make_df(entries, "i bigint, f string, w double"), k, **options
        )
        return np.array(rows_of(neighbours_df)).reshape(len(matrix), -1, 4)

    @pytest.mark.parametrize("tolerance", [0, 0.01])
    def test_pruned_search_matches_brute_force(self, tolerance):
        rng = np.random.default_rng(0)
        matrix = rng.poisson(6, (900, 50)) * (
            rng.random((900, 50)) < 2 / np.arange(2, 52)
        )
        matrix[:, 0] += 1
        matrix[:300] = matrix[0] * rng.integers(1, 9, (300, 1))
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        similarity_matrix = unit_vectors @ unit_vectors.T
        np.fill_diagonal(similarity_matrix, -1)

        result = self.search(matrix, 5, tolerance=tolerance, block_items=25)
        neighbours = result[:, :, 2].astype(int)
        similarities = result[:, :, 3]
        assert (result[:, :, 1] == [1, 2, 3, 4, 5]).all()
        assert all(len(set(neighbour_ids)) == 5 for neighbour_ids in neighbours)
        np.testing.assert_allclose(
            similarities,
            np.take_along_axis(similarity_matrix, neighbours, 1),
            atol=1e-12,
        )
        assert (
            similarities >= -np.sort(-similarity_matrix)[:, :5] - tolerance - 1e-7
        ).all()

    def test_orthogonal_vectors_are_neighbours_with_zero_similarity(self):
        result = self.search(np.eye(3), 5, block_items=1)
        assert result[:, :, 2].tolist() == [[1, 2], [0, 2], [0, 1]]
        assert not result[:, :, 3].any()


def test_hash_collisions_are_not_counted_as_duplicates():
    df = make_df([(1, None), (None, 1), (None, None), (None, None)], "a int, b int")
    assert df.select(xxhash64("a", "b")).distinct().count() == 2
    duplicates_df = profile.duplicate_rows(df)
    assert rows_of(duplicates_df) == [(1,)]
    assert "BroadcastHashJoin" in get_physical_plan(duplicates_df)
