"""End-to-end pipeline for one raw release: bronze, silver and vault, with a quality gate after each."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.numbers import sum_across_months, total
from tallyhouse.operators.reshape import stack
from tallyhouse.plans.bronze import load_bronze
from tallyhouse.plans.silver import load_silver
from tallyhouse.quality.checks import FAIL
from tallyhouse.quality.gates import (
    gate_bronze,
    gate_quality,
    get_gate_results_layer,
    gate_silver,
    measure_release,
)
from tallyhouse.quality.report import QualityReportStore
from tallyhouse.schema import Expectations
from tallyhouse.session import resolve_utc_time
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.snapshots import DatedFolders
from tallyhouse.vault.build import load_vault
from tallyhouse.vault.validation import gate_vault, get_vault_results_layer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineStep:
    """A job with its source and target layers. Quality gates also provide a ``results`` reader."""

    name: str
    source: DatedFolders
    target: DatedFolders
    run: Callable[[], object]
    results: Callable[[str], DataFrame] | None = None

    def is_finished(self, date: str) -> bool:
        """Return whether the target is published and at least as recent as the source."""
        return self.target.published().get(date, -1) >= self.source.published()[date]

    def has_failed(self, date: str) -> bool:
        """Return whether this step is a quality gate with a failed check in its stored results."""
        return bool(
            self.results and self.results(date).filter(col("status") == FAIL).count()
        )


def refresh(
    lake: Lake,
    date: str | None = None,
    clock: datetime | None = None,
    strict: bool = True,
    expected: Expectations = Expectations(),
) -> DataFrame:
    """Run the pipeline from a raw release (the latest by default) to a validated vault.

    Up-to-date steps are skipped, so a rerun resumes an interrupted run and reprocesses files that
    were landed again. Every gate's results are stored. If ``strict``, the first failing gate aborts
    the run and previously failed gates are retried. Returns the ``build_release_inventory`` output.
    """
    date = lake.raw.resolve(date)
    for step in _build_steps(lake, date, resolve_utc_time(clock), strict, expected):
        if step.is_finished(date) and not (strict and step.has_failed(date)):
            log.info("%s of %s is up to date", step.name, date)
        else:
            step.run()
    return build_release_inventory(lake, date)


def _build_steps(
    lake: Lake, date: str, clock: datetime, strict: bool, expected: Expectations
) -> list[PipelineStep]:
    bronze_results = get_gate_results_layer(lake, "bronze")
    silver_results = get_gate_results_layer(lake, "silver")
    report_store = QualityReportStore(lake)
    vault_results = get_vault_results_layer(lake)
    get_stats = cache(lambda: measure_release(lake, date))
    return [
        PipelineStep(
            "bronze", lake.raw, lake.bronze, lambda: load_bronze(lake, date, clock)
        ),
        PipelineStep(
            "bronze gate",
            lake.bronze,
            bronze_results,
            lambda: gate_bronze(lake, lake, date, strict),
            bronze_results.read,
        ),
        PipelineStep(
            "silver",
            lake.bronze,
            lake.silver,
            lambda: load_silver(lake.bronze, lake, date),
        ),
        PipelineStep(
            "silver gate",
            lake.silver,
            silver_results,
            lambda: gate_silver(lake, lake, date, strict, get_stats()),
            silver_results.read,
        ),
        PipelineStep(
            "quality suite",
            lake.silver,
            report_store,
            lambda: gate_quality(
                lake, lake, date, strict, expected, clock, get_stats()
            ),
            report_store.results,
        ),
        PipelineStep(
            "vault",
            lake.silver,
            lake.vault,
            lambda: load_vault(lake.silver, lake, date),
        ),
        PipelineStep(
            "vault gate",
            lake.vault,
            vault_results,
            lambda: gate_vault(lake.silver, lake, date, strict, expected),
            vault_results.read,
        ),
    ]


def build_release_inventory(lake: Lake, date: str) -> DataFrame:
    """Return each stored table's ``row_count`` for a date, and its quantity ``total`` if it has one."""
    tables = {
        "bronze": lake.bronze.read(date).select(
            sum_across_months("{cell}").alias("cantidad")
        ),
        "silver": lake.silver.read(date),
        "quarantine": lake.quarantine.read(date),
        **lake.vault.read(date),
    }

    def sum_quantity(df: DataFrame) -> Column:
        return (
            total("cantidad") if "cantidad" in df.columns else lit(None).cast("bigint")
        )

    return stack(
        df.agg(
            lit(name).alias("table_name"),
            lit(date).alias("ingestion_date"),
            count("*").alias("row_count"),
            sum_quantity(df).alias("total"),
        )
        for name, df in tables.items()
    )
