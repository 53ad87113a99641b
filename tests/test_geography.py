"""Tests for rates, hotspots and routes, using synthetic graphs and a reference Dijkstra search."""

import heapq
import random
from collections import defaultdict

import pytest

from tallyhouse.analytics import queries
from tallyhouse.analytics.geography import find_freight_routes, find_hotspots
from tallyhouse.analytics.rates import offence_rates
from tallyhouse.catalog import load_equivalent_sql
from tallyhouse.schema import CONTEXT_TABLE_SCHEMAS, SILVER_SCHEMA
from tests.compare import run_sql
from tests.samples import make_df, rows_of, silver_row


def make_census_df(*areas: tuple):
    rows = [
        (n, n, 2025, 1, code, population, None)
        for n, (code, population) in enumerate(areas)
    ]
    return make_df(rows, CONTEXT_TABLE_SCHEMAS["census_areas"])


def make_links_df(*roads: tuple):
    rows = [(n, a, b, True, km) for n, (a, b, km) in enumerate(roads)]
    return make_df(rows, CONTEXT_TABLE_SCHEMAS["municipal_links"])


def counts(counts_by_code: dict[int, int]):
    return make_df(
        [silver_row(code=code, cantidad=n) for code, n in counts_by_code.items()],
        SILVER_SCHEMA,
    )


def compute_reference_routes(roads: list[tuple], thefts: dict[int, int]) -> list[tuple]:
    adjacency = defaultdict(dict)
    for a, b, km in roads:
        if None not in (a, b, km) and a != b and km > 0:
            adjacency[a][b] = adjacency[b][a] = min(km, adjacency[a].get(b, km))
    depot = min(adjacency, key=lambda node: (-len(adjacency[node]), node))

    def run_dijkstra(cost_fn) -> dict:
        best, queue = {}, [(0, 0, None, depot)]
        while queue:
            primary_cost, secondary_cost, predecessor, node = heapq.heappop(queue)
            if node not in best:
                best[node] = primary_cost, secondary_cost, predecessor
                for neighbour, km in adjacency[node].items():
                    edge_cost = cost_fn(thefts.get(neighbour, 0), km)
                    heapq.heappush(
                        queue,
                        (
                            primary_cost + edge_cost[0],
                            secondary_cost + edge_cost[1],
                            node,
                            neighbour,
                        ),
                    )
        return best

    safest = run_dijkstra(lambda n_thefts, km: (n_thefts, km))
    shortest = run_dijkstra(lambda n_thefts, km: (km, n_thefts))
    unreachable = (None,) * 3
    return [
        (node, *safest.get(node, unreachable), *shortest.get(node, unreachable)[:2])
        for node in sorted(adjacency)
    ]


class TestRates:
    def test_municipalities_without_population_count_in_totals_but_not_rates(self):
        rows = [
            silver_row(code=code, cantidad=n)
            for code, n in {1: 10, 2: 5, 3: 70}.items()
        ]
        rows.append(silver_row(code=2, clave_entidad=2, cantidad=15))
        rates_df = offence_rates(
            make_df(rows, SILVER_SCHEMA),
            make_census_df((1, 600), (1, 400), (2, 500), (3, -1)),
        )
        assert rows_of(rates_df.drop("anio", "tipo_delito")) == [
            ("municipality", 1, 1, 10, 10, 1000, 1000, 0.5, 2),
            ("municipality", 1, 2, 5, 5, 500, 1000, 0.5, 2),
            ("municipality", 1, 3, 70, 0, 0, None, None, None),
            ("municipality", 2, 2, 15, 15, 500, 3000, 1.5, 1),
            ("nation", None, None, 100, 30, 1500, 2000, 1, 1),
            ("state", 1, None, 85, 15, 1500, 1000, 0.5, 2),
            ("state", 2, None, 15, 15, 500, 3000, 1.5, 1),
        ]

    def test_ranks_rates_beyond_double_precision(self):
        large_count = 2**60
        census_df = make_census_df((1, large_count + 1), (2, large_count + 2))
        rates_df = offence_rates(
            counts({1: large_count, 2: large_count + 1}), census_df
        )
        municipalities_df = rates_df.filter("level = 'municipality'")
        actual = rows_of(municipalities_df, "clave_municipio", "rate", "position")
        assert actual == [(1, 100_000, 2), (2, 100_000, 1)]


class TestHotspots:
    CHAIN = [(code, code + 1, None) for code in range(39)]

    def zones(self, offences: dict[int, int]):
        baseline = dict.fromkeys(range(40), 1)
        census_df = make_census_df(*baseline.items())
        return find_hotspots(
            counts(baseline | offences), census_df, make_links_df(*self.CHAIN)
        )

    def test_non_adjacent_clusters_form_separate_zones(self):
        hotspots_df = self.zones(dict.fromkeys([5, 6, 7, 30, 31], 99)).filter(
            "zone_code IS NOT NULL"
        )
        actual = rows_of(hotspots_df, "clave_municipio", "zone_code", "zone_size")
        assert actual == [(5, 5, 3), (6, 5, 3), (7, 5, 3), (30, 30, 2), (31, 30, 2)]

    def test_uniform_rates_have_null_z_score_and_zone(self):
        assert set(rows_of(self.zones({}), "z_score", "zone_code")) == {(None, None)}


class TestRoutes:
    def test_archive_routes_match_reference_dijkstra(self, spark, archive):
        roads = run_sql(
            "SELECT municipio_a, municipio_b, road_km FROM municipal_links", archive
        )
        thefts = run_sql(
            "SELECT clave_municipio, sum(cantidad)::BIGINT"
            f" FROM ({load_equivalent_sql('latest_silver')})"
            " WHERE anio = 2025 AND tipo_delito = 'Robo' AND cantidad > 0 GROUP BY 1",
            archive,
        )
        roads, thefts = (
            list(zip(*table.to_pydict().values())) for table in (roads, thefts)
        )
        actual = rows_of(queries.safest_freight_routes(spark, archive))
        assert actual == compute_reference_routes(roads, dict(thefts))

    def test_routes_can_cross_block_boundaries_repeatedly(self, limit):
        limit("operators.paths.BLOCK_EDGES", 90)
        rng = random.Random(0)
        roads = [
            (a, a + rng.randint(1, 9), rng.randint(1, 3)) for a in [*range(60)] * 2
        ]
        roads.append((100, 101, 1))
        thefts = {code: rng.choice([0, 0, 1, 30]) for code in range(70)}
        actual = rows_of(find_freight_routes(counts(thefts), make_links_df(*roads)))
        assert actual == compute_reference_routes(roads, thefts)

    @pytest.mark.parametrize(
        "depot, last", [(1, (4, 0, 10, 3, 2, 50)), (9, (4, *[None] * 5))]
    )
    def test_safest_route_prefers_fewer_thefts_over_shorter_distance(self, depot, last):
        links_df = make_links_df((1, 2, 1), (2, 4, 1), (1, 3, 5), (4, 3, 5), (3, 4, 8))
        assert (
            rows_of(find_freight_routes(counts({1: 7, 2: 50}), links_df, depot))[-1]
            == last
        )
