"""Named queries that compare and merge releases. Merges start from a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.history import revisions
from tallyhouse.sources.lake import Lake, open_layers
from tallyhouse.sources.snapshots import copy_snapshots


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells added, removed or revised in the latest silver snapshot."""
    silver = open_layers(spark, data_dir).silver
    return revisions.find_changed_cells(silver.previous(), silver.latest())


def revisions_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes in the latest silver snapshot by calendar month."""
    silver = open_layers(spark, data_dir).silver
    return revisions.revisions_by_period(silver.previous(), silver.latest())


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much each release changed the yearly totals per municipality."""
    return revisions.find_revised_yearly_totals(open_layers(spark, data_dir).bronze)
