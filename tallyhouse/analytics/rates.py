"""Per-capita offence rates for comparing locations with different populations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, try_divide, when

from tallyhouse.analytics.series import reported
from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running import with_running_totals
from tallyhouse.schema import DOUBLE, INT, LONG, TEXT, make_schema
from tallyhouse.sources.lake import Lake, Layers
from tallyhouse.sources.scratch import pin

PER_INHABITANTS = 100_000

RATES_SCHEMA = make_schema(
    anio=INT,
    tipo_delito=TEXT,
    level=TEXT,
    clave_entidad=LONG,
    clave_municipio=LONG,
    total=LONG,
    covered_total=LONG,
    population=LONG,
    rate=DOUBLE,
    national_ratio=DOUBLE,
    position=LONG,
)

_SERIES_KEYS = ["anio", "tipo_delito"]
_LOCATION_KEYS = ["level", "clave_entidad", "clave_municipio"]


def aggregate_population(census: DataFrame) -> DataFrame:
    """Sum ``population`` by municipality and year over census areas with a known population."""
    populated_areas = census.filter("population > 0").groupBy("clave_municipio", "anio")
    return populated_areas.agg(F.sum("population").alias("population"))


def offence_rates(silver: DataFrame, census: DataFrame) -> DataFrame:
    """Compute municipal, state and national rates per year and offence type.

    Both the numerator (``covered_total``) and the denominator include only municipalities with a
    known population, so missing census data does not inflate the rate. ``position`` is the rate's
    rank within its geographic level.
    """
    code_cols = _LOCATION_KEYS[1:]
    totals = (
        reported(silver, "tipo_delito", *code_cols)
        .groupBy(*_SERIES_KEYS, *code_cols)
        .sum("cantidad")
    )
    renamed_totals = totals.toDF(*_SERIES_KEYS, "state", "member", "total")
    population = aggregate_population(census).toDF("member", "anio", "people")
    with_population = lookup_join(
        renamed_totals, population, ["member", "anio"], "left"
    )
    levels_sql = (
        "'municipality', state, member, 'state', state, NULL, 'nation', NULL, NULL"
    )
    # If a municipality code appears in two states, count its population only once nationally.
    municipality_totals = (
        with_population.selectExpr(
            "*", f"stack(3, {levels_sql}) AS ({', '.join(_LOCATION_KEYS)})"
        )
        .groupBy(*_SERIES_KEYS, *_LOCATION_KEYS, "member", "people")
        .agg(F.sum("total").alias("total"))
    )
    location_totals = municipality_totals.groupBy(*_SERIES_KEYS, *_LOCATION_KEYS).agg(
        F.sum("total").alias("total"),
        total(when(col("people").isNotNull(), col("total"))).alias("covered_total"),
        total("people").alias("population"),
    )
    rate = try_divide(col("covered_total") * float(PER_INHABITANTS), "population")
    rates = pin(_with_exact_rate(location_totals.withColumn("rate", rate)))

    national_rates = rates.filter("level = 'nation'").select(
        *_SERIES_KEYS, col("rate").alias("national")
    )
    with_national_rate = lookup_join(rates, national_rates, _SERIES_KEYS)
    partition_keys = [*_SERIES_KEYS, "level"]
    tie_counts = (
        rates.filter("rate IS NOT NULL").groupBy(*partition_keys, "exact").count()
    )
    cumulative_counts = with_running_totals(
        tie_counts, {"upto": col("count")}, [desc("exact")], partition_keys
    )
    ranks = cumulative_counts.selectExpr(
        *partition_keys, "exact", "upto - count + 1 AS position"
    )
    ranked = lookup_join(with_national_rate, ranks, [*partition_keys, "exact"], "left")
    return ranked.withColumn("national_ratio", try_divide("rate", "national")).select(
        RATES_SCHEMA.names
    )


def load_offence_rates(
    layers: Layers, lake: Lake, date: str | None = None
) -> DataFrame:
    """Write gold rates for a silver snapshot (default: latest) and return the written table."""
    date = layers.silver.resolve(date)
    rates = offence_rates(layers.silver.read(date), layers.context("census_areas"))
    return lake.layer("gold/offence_rates", RATES_SCHEMA).write(date, rates)


def _with_exact_rate(location_totals: DataFrame) -> DataFrame:
    """Add an ``exact`` sort key for the rate, computed by long division to 126 fractional bits.

    This precision is enough to distinguish any two different ratios of BIGINTs.
    """
    digit_exprs, dividend_expr = [], "covered_total"
    for _ in range(3):
        digit_exprs.append(f"({dividend_expr}) div population")
        dividend_expr = (
            f"CAST(({dividend_expr}) % population AS DECIMAL(19, 0)) * {2**63}BD"
        )
    quotient = when(col("population") > 0, array(*map(expr, digit_exprs)))
    return location_totals.withColumn("exact", quotient)
