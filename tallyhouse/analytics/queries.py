"""Named analytics queries over the monthly table or the latest silver snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    coverage,
    exploration,
    geography,
    hierarchy,
    municipalities,
    rates,
    series,
    sketches,
)
from tallyhouse.analytics.exploration import HOMICIDE, MEASURE_COL
from tallyhouse.analytics.report import write_analysis_report
from tallyhouse.analytics.spellings import (
    canonicalize_spellings,
    build_spelling_catalog,
)
from tallyhouse.operators import ranking
from tallyhouse.operators.distribution import find_iqr_outliers
from tallyhouse.operators.profile import profile_table_with_cardinality
from tallyhouse.operators.reshape import cast_columns
from tallyhouse.schema import ANALYSIS_YEAR
from tallyhouse.sources.files import create_empty_df
from tallyhouse.sources.lake import Lake, latest_silver, read_monthly_table, open_layers
from tallyhouse.sources.scratch import create_scratch_dir


def _format_ranking(ranked: DataFrame) -> DataFrame:
    return cast_columns(ranked.orderBy("position"), {"position": "int"})


def monthly_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploratory analysis tables and return the headline metrics."""
    return write_analysis_report(
        read_monthly_table(spark, data_dir), create_scratch_dir(spark)
    )


def monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the monthly table's size and coverage."""
    return exploration.overview(read_monthly_table(spark, data_dir))


def monthly_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and distinct count of each column in the monthly table."""
    return profile_table_with_cardinality(read_monthly_table(spark, data_dir))


def monthly_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the monthly table's numeric and date columns."""
    return exploration.description(read_monthly_table(spark, data_dir))


def monthly_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monthly table's nulls, duplicate rows and zeros."""
    return exploration.data_quality(read_monthly_table(spark, data_dir))


def incidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the positive monthly counts with 100 equal-width bins."""
    return exploration.positive_histogram(read_monthly_table(spark, data_dir))


def incidence_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and number of outliers for the positive monthly counts."""
    return exploration.positive_box_stats(read_monthly_table(spark, data_dir))


def box_outliers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positive monthly counts that are IQR outliers for their offence type."""
    columns = [
        "cvegeo",
        "mes",
        "tipo_delito",
        "subtipo_delito",
        "modalidad",
        MEASURE_COL,
    ]
    positive_counts = read_monthly_table(spark, data_dir).filter(f"{MEASURE_COL} > 0")
    return find_iqr_outliers(positive_counts, MEASURE_COL, ["tipo_delito"]).select(
        *columns, "q1", "q3"
    )


def totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the year's offences by month."""
    return exploration.month_totals(read_monthly_table(spark, data_dir))


def rank_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by total offences in ascending order."""
    return _format_ranking(
        exploration.state_ranking(read_monthly_table(spark, data_dir))
    )


def rank_states_for_type(
    spark: SparkSession, data_dir: str, offence_type: str = HOMICIDE
) -> DataFrame:
    """Rank states by their total for one offence type in ascending order."""
    monthly = read_monthly_table(spark, data_dir)
    return _format_ranking(exploration.state_ranking_for_type(monthly, offence_type))


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 municipalities by total offences."""
    return exploration.leading_municipalities(read_monthly_table(spark, data_dir))


def top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 offence types by total offences."""
    return exploration.leading_types(read_monthly_table(spark, data_dir))


def legal_interest_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total offences for each affected legal interest."""
    return _format_ranking(exploration.shares(read_monthly_table(spark, data_dir)))


def top_types_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals for the top 5 offence types."""
    return exploration.leading_types_by_month(read_monthly_table(spark, data_dir))


def pivot_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot offence totals by state and month for a heat map."""
    return _format_ranking(
        exploration.state_month_matrix(read_monthly_table(spark, data_dir))
    )


def pareto_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by total offences in descending order, with their cumulative share."""
    return _format_ranking(
        exploration.pareto_curve(read_monthly_table(spark, data_dir))
    )


def canonical_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a state, legal interest or offence type to its canonical form."""
    columns = ["entidad", "bien_juridico", "tipo_delito"]
    return build_spelling_catalog(read_monthly_table(spark, data_dir), columns)


def pareto_states_harmonized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the state Pareto curve after canonicalizing state names."""
    monthly = canonicalize_spellings(read_monthly_table(spark, data_dir), ["entidad"])
    return _format_ranking(exploration.pareto_curve(monthly))


def pareto_cutoff(
    spark: SparkSession, data_dir: str, threshold_pct: float = 80
) -> DataFrame:
    """Count the top states needed to exceed a share of all offences (80 percent by default)."""
    curve = ranking.compute_pareto_curve(
        read_monthly_table(spark, data_dir), ["entidad"], MEASURE_COL
    )
    return ranking.compute_pareto_cutoff(curve, threshold_pct).withColumnRenamed(
        "groups", "states"
    )


def type_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly percentage distribution for each of the top 10 offence types."""
    return exploration.seasonality(read_monthly_table(spark, data_dir))


def pareto_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the municipality Pareto curve, flagging those within the 80 percent cutoff."""
    return municipalities.compute_concentration_curve(
        read_monthly_table(spark, data_dir)
    )


def top_municipalities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 municipalities per state and offence type."""
    return municipalities.get_top_municipalities_per_state(
        read_monthly_table(spark, data_dir)
    )


def municipality_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each municipality a national percentile and tier per offence type."""
    return municipalities.assign_risk_tiers(read_monthly_table(spark, data_dir))


def offence_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's offence type distribution with the national distribution."""
    return municipalities.compute_location_quotients(
        read_monthly_table(spark, data_dir)
    )


def pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the state Pareto curve across all years of the latest silver snapshot."""
    return _format_ranking(
        exploration.pareto_curve(latest_silver(spark, data_dir), measure="cantidad")
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each legal interest's share across all years of the latest silver snapshot."""
    return _format_ranking(
        exploration.shares(latest_silver(spark, data_dir), measure="cantidad")
    )


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top offence types' seasonality across all years of the latest silver snapshot."""
    return exploration.seasonality(latest_silver(spark, data_dir), measure="cantidad")


def offence_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly totals at every level of the offence hierarchy."""
    return hierarchy.compute_hierarchy_totals(latest_silver(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change per municipality, offence type and month."""
    return series.year_over_year(latest_silver(spark, data_dir))


def rolling_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 12-month and year-to-date totals per municipality and month."""
    return series.rolling_years(latest_silver(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a municipality did not report."""
    return series.find_reporting_gaps(latest_silver(spark, data_dir))


def monthly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months with counts far above those of the preceding 12 months."""
    return series.spikes(latest_silver(spark, data_dir))


def municipal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per municipality and offence type."""
    return series.fit_linear_trends(latest_silver(spark, data_dir))


def trimmed_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly baseline per municipality and offence type, excluding spikes."""
    return series.baselines_without_spikes(latest_silver(spark, data_dir))


def coverage_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly index per offence type, adjusted for reporting coverage."""
    return coverage.adjusted_index(latest_silver(spark, data_dir))


def approx_catalog_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key counts per silver snapshot and across all snapshots."""
    return sketches.catalog_cardinality(open_layers(spark, data_dir).silver.read_all())


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of positive counts per offence type and year."""
    return sketches.estimate_count_quantiles(latest_silver(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (municipality, offence type) pairs with at least 0.1 percent of all offences."""
    return sketches.find_heavy_hitters(latest_silver(spark, data_dir))


def gold_offence_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ranked yearly per-capita offence rates at municipal, state and national level."""
    layers = open_layers(spark, data_dir)
    if not layers.silver.dates():
        return create_empty_df(spark, rates.RATES_SCHEMA)
    return rates.load_offence_rates(layers, Lake.scratch(spark))


def offence_hot_zones(
    spark: SparkSession, data_dir: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Find clusters of adjacent municipalities with high offence rates."""
    layers = open_layers(spark, data_dir)
    census = layers.context("census_areas")
    links = layers.context("municipal_links")
    return geography.find_hotspots(layers.silver.latest(), census, links, year)


def safest_freight_routes(
    spark: SparkSession,
    data_dir: str,
    depot: int | None = None,
    year: int = ANALYSIS_YEAR,
    offence_type: str = geography.THEFT,
) -> DataFrame:
    """Find the lowest-theft and shortest road routes from a depot to each municipality."""
    layers = open_layers(spark, data_dir)
    links = layers.context("municipal_links")
    return geography.find_freight_routes(
        layers.silver.latest(), links, depot, year, offence_type
    )
