"""Job that runs the full exploratory analysis and writes the source table for each chart."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when

from tallyhouse.analytics import exploration
from tallyhouse.analytics.exploration import MEASURE_COL
from tallyhouse.functions.numbers import percent, total
from tallyhouse.operators.ranking import sum_by_group
from tallyhouse.operators.reshape import outer_join_all
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.files import write_table
from tallyhouse.sources.lake import UNDATED
from tallyhouse.sources.scratch import pin
from tallyhouse.sources.snapshots import TableSetFolder, new_version

Analysis = Callable[[DataFrame], DataFrame]

ROW_ANALYSES: dict[str, Analysis] = {
    "data_quality": exploration.data_quality,
    "overview": exploration.overview,
    "top_municipalities": exploration.leading_municipalities,
}

# These analyses only need the row count for each combination of FREQUENCY_KEYS.
FREQUENCY_KEYS = ("anio", "mes", "fecha", MEASURE_COL)
FREQUENCY_ANALYSES: dict[str, Analysis] = {
    "description": partial(exploration.description, times="count"),
    "histogram": partial(exploration.positive_histogram, times="count"),
    "box_stats": partial(exploration.positive_box_stats, times="count"),
}

# These analyses only sum the measure by subsets of ROLLUP_KEYS, so they share a single scan.
ROLLUP_KEYS = ("entidad", "bien_juridico", "tipo_delito", "mes", "mes_nombre")
ROLLUP_ANALYSES: dict[str, Analysis] = {
    "month_totals": exploration.month_totals,
    "state_ranking": exploration.state_ranking,
    "homicide_ranking": exploration.state_ranking_for_type,
    "top_types": exploration.leading_types,
    "legal_interest_shares": exploration.shares,
    "top_types_trend": exploration.leading_types_by_month,
    "state_by_month": exploration.state_month_matrix,
    "state_pareto": exploration.pareto_curve,
    "seasonality": exploration.seasonality,
}


def get_report_folder(spark: SparkSession, folder: str) -> TableSetFolder:
    """Return a handle to the report in ``folder``; its ``read()`` returns the tables by name."""
    return TableSetFolder(spark, folder, label="report")


def write_analysis_report(monthly: DataFrame, folder: str) -> DataFrame:
    """Atomically replace the report's Parquet tables and return the final one, ``headlines``."""
    spark = monthly.sparkSession
    analyses = FREQUENCY_ANALYSES | ROW_ANALYSES | ROLLUP_ANALYSES
    totals = monthly.groupBy(*ROLLUP_KEYS).agg(F.sum(MEASURE_COL).alias(MEASURE_COL))
    aggregation_tasks = (
        partial(pin, df) for df in (totals, monthly.groupBy(*FREQUENCY_KEYS).count())
    )
    rollup, frequencies = run_in_parallel(spark, aggregation_tasks)
    sources = dict.fromkeys(ROLLUP_ANALYSES, rollup) | dict.fromkeys(
        FREQUENCY_ANALYSES, frequencies
    )

    def write_analysis(name: str, analysis: Analysis) -> DataFrame:
        return write_table(analysis(sources.get(name, monthly)), f"{path}/{name}")

    with new_version([get_report_folder(spark, folder)], UNDATED) as (path,):
        written_tables = run_in_parallel(
            spark, (partial(write_analysis, *item) for item in analyses.items())
        )
        return write_table(
            _build_headline_metrics(dict(zip(analyses, written_tables))),
            f"{path}/headlines",
        )


def _build_headline_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    def get_top_by_total(key: str) -> Column:
        return min_by(key, struct(-col("total"), key))

    tables = {
        **tables,
        "month_totals": sum_by_group(tables["month_totals"], ["mes"], "total"),
    }
    top_ten_total = F.sum(when(col("position") <= 10, col("total")))
    metric_exprs = {
        "month_totals": [
            total("total").alias("total"),
            get_top_by_total("mes").alias("peak_month"),
        ],
        "state_pareto": [
            get_top_by_total("entidad").alias("leading_state"),
            top_ten_total.alias("top_states"),
        ],
        "top_types": [get_top_by_total("tipo_delito").alias("leading_type")],
        "legal_interest_shares": [
            get_top_by_total("bien_juridico").alias("leading_legal_interest")
        ],
        "homicide_ranking": [
            get_top_by_total("entidad").alias("leading_homicide_state")
        ],
        "top_municipalities": [F.sum("total").alias("top_municipalities")],
    }
    return outer_join_all(
        [tables[name].agg(*agg_exprs) for name, agg_exprs in metric_exprs.items()]
    ).select(
        "total",
        "leading_state",
        "leading_type",
        "leading_legal_interest",
        "peak_month",
        "leading_homicide_state",
        percent("top_states", "total").alias("top_states_pct"),
        percent("top_municipalities", "total").alias("top_municipalities_pct"),
    )
