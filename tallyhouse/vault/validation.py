"""The vault's 26 assertions, and diagnostics for the ones that fail most often."""

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.hashing import pack_hash_key
from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import audit_key_integrity, find_orphan_keys
from tallyhouse.operators.profile import null_count
from tallyhouse.operators.reshape import outer_join_all, stack
from tallyhouse.quality.checks import status
from tallyhouse.quality.gates import enforce_gate
from tallyhouse.schema import INT, LONG, TEXT, Expectations, make_schema
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.snapshots import SnapshotFolder, SnapshotReader
from tallyhouse.vault.build import build_vault
from tallyhouse.vault.model import (
    HUBS,
    LINK,
    LINK_KEY,
    LINKED_HUBS,
    PERIOD_HUB,
    SATELLITE,
    STATE_HUB,
    TABLES,
)
from tallyhouse.vault.years import link_rows, aggregate_link_years

ASSERTIONS_SCHEMA = make_schema(
    position=INT, check_name=TEXT, observed=LONG, expected=LONG, status=TEXT
)

_PRIMARY_KEYS = {**{hub.name: hub.hashkey for hub in HUBS}, LINK: LINK_KEY}
_KEY_STATS = ("owner_rows", "null_keys", "duplicate_keys", "orphan_rows")


def check_vault(
    vault: Mapping[str, DataFrame],
    silver: DataFrame,
    expected: Expectations = Expectations(),
    matching: str = "",
) -> DataFrame:
    """Validate the vault tables against each other and against their source silver snapshot.

    Checks existence, row counts, null keys, duplicate keys, orphans and the total, in that order. A
    missing table fails its existence check and is treated as empty in the others. ``matching`` is a
    regex that selects assertions by name; only the statistics they require are computed.
    """
    assertions = enumerate(_build_assertions(vault, expected), start=1)
    selected = {
        position: assertion
        for position, assertion in assertions
        if re.search(matching, assertion[0])
    }
    row_exprs = (
        f"struct({position} AS position, '{name}' AS check_name,"
        f" bigint({observed_value}) AS observed, bigint({expected_value}) AS expected)"
        for position, (name, observed_value, expected_value) in selected.items()
    )
    empty_tables = {} if set(TABLES) <= set(vault) else build_vault(silver.limit(0))
    required_stats = {value for _, *values in selected.values() for value in values}
    stats = _compute_stats({**empty_tables, **vault}, silver, required_stats)
    results = stats.selectExpr(f"inline(array({', '.join(row_exprs)}))")
    return results.withColumn("status", status(col("observed") == col("expected")))


def _build_assertions(
    vault: Mapping[str, DataFrame], expected: Expectations
) -> Iterator[tuple[str, str | int, str | int]]:
    """Yield (name, observed, expected). Each value is a number or a ``_compute_stats`` column name."""
    for name in TABLES:
        yield f"{name}_exists", int(name in vault), 1
    yield f"{STATE_HUB.name}_rows", f"{STATE_HUB.name}_owner_rows", expected.states
    yield f"{PERIOD_HUB.name}_rows", f"{PERIOD_HUB.name}_owner_rows", expected.periods
    yield f"{LINK}_rows", f"{LINK}_owner_rows", "silver_rows"
    yield f"{SATELLITE}_rows", "satellite_rows", "silver_rows"
    for name in _PRIMARY_KEYS:
        yield f"{name}_null_keys", f"{name}_null_keys", 0
    yield f"{SATELLITE}_null_hashdiffs", "null_hashdiffs", 0
    for name in _PRIMARY_KEYS:
        yield f"{name}_duplicate_keys", f"{name}_duplicate_keys", 0
    for name in (*(hub.name for hub in LINKED_HUBS), LINK):
        yield f"{name}_orphans", f"{name}_orphan_rows", 0
    yield f"{SATELLITE}_total", "satellite_total", "silver_total"


def _compute_stats(
    vault: Mapping[str, DataFrame], silver: DataFrame, required_stats: set
) -> DataFrame:
    """Compute ``required_stats`` as a single row, reading each key column only once."""
    child_by_parent = {LINK: SATELLITE, **{hub.name: LINK for hub in LINKED_HUBS}}
    key_refs = [(name, name, True) for name in _PRIMARY_KEYS]
    for parent, table in child_by_parent.items():
        if f"{parent}_orphan_rows" in required_stats:
            key_refs.append((table, parent, False))
    table_ids = {parent: table_id for table_id, parent in enumerate(_PRIMARY_KEYS)}

    def unpivot_keys(table: str, parents: set[str]) -> DataFrame:
        table_refs = (
            (parent, is_pk)
            for source, parent, is_pk in key_refs
            if source == table and parent in parents
        )
        stack_rows = [
            f"{table_ids[parent]}Y, {_PRIMARY_KEYS[parent]}, {is_pk}"
            for parent, is_pk in table_refs
        ]
        return vault[table].selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (home, key, owner)"
        )

    def union_keys(parents: set[str]) -> DataFrame:
        source_tables = dict.fromkeys(
            table for table, parent, _ in key_refs if parent in parents
        )
        return stack(unpivot_keys(table, parents) for table in source_tables)

    # Hub keys have low cardinality, so partial aggregation shrinks them before the shuffle. Link
    # keys are nearly unique, so only they benefit from being packed as binary.
    link_keys = union_keys({LINK}).withColumn("key", pack_hash_key("key"))
    key_dfs = union_keys({hub.name for hub in HUBS}), link_keys
    key_stats = stack(
        audit_key_integrity(keys, ["home"]) for keys in key_dfs
    ).selectExpr(
        *(
            f"coalesce(max(IF(home = {table_id}, {stat}, NULL)), 0) AS {name}_{stat}"
            for name, table_id in table_ids.items()
            for stat in _KEY_STATS
        )
    )
    satellite_stats = vault[SATELLITE].agg(
        count("*").alias("satellite_rows"),
        null_count("hashdiff").alias("null_hashdiffs"),
        total("cantidad").alias("satellite_total"),
    )
    silver_stats = silver.agg(
        count("*").alias("silver_rows"), total("cantidad").alias("silver_total")
    )
    stats_dfs = (key_stats, satellite_stats, silver_stats)
    return outer_join_all(
        [df for df in stats_dfs if required_stats & set(df.columns)] or [silver_stats]
    )


def get_vault_results_layer(lake: Lake) -> SnapshotFolder:
    """Return the layer that stores the results of the vault quality gate."""
    return lake.layer("reports/vault_validation", ASSERTIONS_SCHEMA)


def gate_vault(
    silver: SnapshotReader,
    lake: Lake,
    date: str | None = None,
    strict: bool = True,
    expected: Expectations = Expectations(),
) -> DataFrame:
    """Validate a stored vault (latest by default) against the silver snapshot of the same date.

    Writes and returns the results. If ``strict``, raises with the first failed check's position.
    """
    date = silver.resolve(lake.vault.resolve(date))
    results = check_vault(lake.vault.read(date), silver.read(date), expected)
    return enforce_gate(
        get_vault_results_layer(lake).write(date, results),
        f"The vault gate of {date}",
        strict,
    )


def find_missing_hub_keys(silver: DataFrame, previous_silver: DataFrame) -> DataFrame:
    """Find keys in the link of ``silver`` that are missing from the hubs of ``previous_silver``.

    These keys must be inserted into the hubs before the new link can be loaded without orphans.
    """
    link = link_rows(aggregate_link_years(silver), {})
    key_columns = [col(hub.hashkey).alias(hub.name) for hub in LINKED_HUBS]
    referenced_keys = link.unpivot([], key_columns, "hub_name", "hashkey")
    existing_keys = stack(
        previous_silver.select(*hub.key_columns)
        .distinct()
        .select(lit(hub.name).alias("hub_name"), hub.hash().alias("hashkey"))
        for hub in LINKED_HUBS
    )
    return find_orphan_keys(
        referenced_keys, existing_keys, referenced_keys.columns
    ).withColumnRenamed("rows", "link_rows")


def find_conflicting_hub_keys(silver: DataFrame) -> DataFrame:
    """Find hash keys that would appear in a hub more than once with different attribute values."""
    variants = stack(
        silver.groupBy(*hub.columns)
        .count()
        .select(lit(hub.name).alias("hub_name"), hub.hash().alias("hashkey"), "count")
        for hub in HUBS
    )
    # count(hashkey) gives null keys zero variants without a filter that would push hashing into the scan.
    key_counts = variants.groupBy("hub_name", "hashkey").agg(
        count("hashkey").alias("variants"), F.sum("count").alias("silver_rows")
    )
    return key_counts.filter("variants > 1")
