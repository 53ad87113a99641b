"""Build a vault snapshot from a silver snapshot.

No data is filtered or cleaned here: null keys stay null, and a key with two spellings produces two
hub rows. These issues are left for validation to report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, lit, spark_partition_id

from tallyhouse.operators.balance import LEAST_TASK_ROWS, estimate_rebalance_partitions
from tallyhouse.operators.months import unpack_months
from tallyhouse.operators.ranking import sort_rows
from tallyhouse.operators.reshape import distinct_combinations
from tallyhouse.sources.files import table_inventory
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.scratch import pin
from tallyhouse.sources.snapshots import SnapshotReader
from tallyhouse.vault.model import (
    AUDIT_COLUMN_MAP,
    HUBS,
    LINK,
    LINK_KEY,
    LINKED_HUBS,
    LINKED_KEYS,
    MUNICIPALITY_HUB,
    PERIOD_HUB,
    SATELLITE,
    STATE_HUB,
    Hub,
    count_hashdiff,
    link_hash,
)
from tallyhouse.vault.recurring import with_hashdiff, with_hub_key
from tallyhouse.vault.years import (
    deduplicate_link_years,
    aggregate_link_years,
    with_link_keys,
)


def earliest_audit_exprs() -> list[Column]:
    """Return aggregates for the minimum load time and source, which may come from different rows."""
    return [F.min(column).alias(name) for column, name in AUDIT_COLUMN_MAP.items()]


def build_hub(silver: DataFrame, hub: Hub) -> DataFrame:
    """Build a sorted hub table with one row per distinct combination of the hub's columns."""
    # min() on strings forces a sort aggregate, so shrink the input with a hash aggregate first.
    return _build_hub_rows(
        distinct_combinations(silver, *hub.columns, *AUDIT_COLUMN_MAP), hub
    )


def _build_hub_rows(df: DataFrame, hub: Hub) -> DataFrame:
    hub_df = df.groupBy(*hub.columns).agg(*earliest_audit_exprs())
    return sort_rows(hub_df, hub.sorted_by).select(hub.hash(), "*")


def build_link(silver: DataFrame) -> DataFrame:
    """Build the link, deduplicated by municipality, offence class (ignoring case) and period."""
    link_years = deduplicate_link_years(
        aggregate_link_years(silver, list(AUDIT_COLUMN_MAP)), *earliest_audit_exprs()
    )
    return with_link_keys(unpack_months(link_years, [])).select(
        LINK_KEY, *LINKED_KEYS, *AUDIT_COLUMN_MAP.values()
    )


def with_link_key(silver: DataFrame) -> DataFrame:
    """Add each row's link key."""
    hashed_df = silver.select("*", *(hub.hash() for hub in LINKED_HUBS))
    return hashed_df.select(*silver.columns, link_hash())


def build_satellite(silver: DataFrame) -> DataFrame:
    """Map each silver row to its link key, count, hashdiff and lineage, without a shuffle."""
    return _select_satellite_columns(
        with_link_key(silver).select("*", count_hashdiff())
    )


def _select_satellite_columns(hashed_df: DataFrame) -> DataFrame:
    return hashed_df.select(
        LINK_KEY,
        *(col(column).alias(name) for column, name in AUDIT_COLUMN_MAP.items()),
        "hashdiff",
        col("fecha_periodo").alias("effective_from_date"),
        "cantidad",
        col("_source_file").alias("source_file"),
        col("_source_file_sha256").alias("source_file_sha256"),
        col("_ingestion_date").alias("ingestion_date"),
    )


def build_vault(silver: DataFrame) -> dict[str, DataFrame]:
    """Build the six tables, keyed by name, with one scan each for the hubs, link and satellite.

    The hub scan also counts rows per partition, so skewed input can be repartitioned before hashing,
    and rows per key, so the satellite can reuse precomputed hashes for the most frequent hub keys.
    """
    grouping_sets = {hub: [*hub.columns, *AUDIT_COLUMN_MAP] for hub in LINKED_HUBS}
    # Each grouping set copies every row, so group partition IDs with periods and states with municipalities.
    grouping_sets[PERIOD_HUB].append("_task")
    group_columns = list(
        dict.fromkeys(name for names in grouping_sets.values() for name in names)
    )
    tagged_df = silver.withColumn("_task", spark_partition_id())
    agg_exprs = grouping_id().alias("_left_out"), count("*").alias("load")
    grouped_df = pin(
        tagged_df.groupingSets(list(grouping_sets.values()), *group_columns).agg(
            *agg_exprs
        )
    )

    def filter_grouping_set(names: list[str]) -> DataFrame:
        bitmask = "".join("0" if name in names else "1" for name in group_columns)
        return grouped_df.filter(col("_left_out") == int(bitmask, 2))

    hub_groups = {
        hub: filter_grouping_set(names) for hub, names in grouping_sets.items()
    }
    hub_groups[STATE_HUB] = hub_groups[MUNICIPALITY_HUB]
    partition_sizes = (
        hub_groups[PERIOD_HUB].groupBy("_task").agg(F.sum("load").alias("load"))
    )
    num_partitions = estimate_rebalance_partitions(partition_sizes, LEAST_TASK_ROWS)
    satellite_input = silver.repartition(num_partitions) if num_partitions else silver
    for hub in LINKED_HUBS:
        satellite_input = with_hub_key(satellite_input, hub, hub_groups[hub])
    return {
        **{hub.name: _build_hub_rows(hub_groups[hub], hub) for hub in HUBS},
        LINK: build_link(silver),
        SATELLITE: _select_satellite_columns(
            with_hashdiff(satellite_input).select("*", link_hash())
        ),
    }


def load_vault(
    silver: SnapshotReader, lake: Lake, date: str | None = None
) -> DataFrame:
    """Build and write the vault for a silver snapshot (latest by default), and list its tables."""
    date = silver.resolve(date)
    written_tables = lake.vault.write(date, build_vault(silver.read(date)))
    vault_path = lake.vault.location(date)
    return table_inventory(written_tables, lambda name: f"{vault_path}/{name}").select(
        "table_name", lit(date).alias("ingestion_date"), "row_count", "size_mb"
    )
