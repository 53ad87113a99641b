"""Build a reporting mart from the vault."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, trim

from tallyhouse.functions.hashing import pack_hash_key
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import upper_case
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import filter_not_null
from tallyhouse.schema import LONG, TEXT, make_schema
from tallyhouse.sources.lake import Lake
from tallyhouse.vault.model import (
    LINK,
    LINK_KEY,
    MUNICIPALITY_HUB,
    OFFENCE_HUB,
    PERIOD_HUB,
    SATELLITE,
    Hub,
)

STATE_MART_SCHEMA = make_schema(
    clave_entidad=LONG, tipo_delito=TEXT, anio_mes=TEXT, satellite_rows=LONG, total=LONG
)


def state_mart(vault: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the satellite rows with a non-null key by state, offence type and month.

    Hubs repeat a hash key per spelling, so take the minimum value per key to avoid double counting.
    """
    attributes: dict[Hub, Column] = {
        MUNICIPALITY_HUB: F.min("clave_entidad").alias("clave_entidad"),
        OFFENCE_HUB: F.min(upper_case(trim("tipo_delito"))).alias("tipo_delito"),
        PERIOD_HUB: F.min("anio_mes").alias("anio_mes"),
    }
    enriched_link = filter_not_null(vault[LINK], LINK_KEY)
    for hub, attribute in attributes.items():
        lookup_df = vault[hub.name].groupBy(hub.hashkey).agg(attribute)
        enriched_link = lookup_join(enriched_link, lookup_df, [hub.hashkey])

    # Link keys don't compress, so shuffle them as binary. Keep the packed key non-nullable, or the
    # join's null check would pack each key a second time.
    packed_key = coalesce(pack_hash_key(LINK_KEY), lit(b"")).alias(LINK_KEY)
    satellite_totals = (
        filter_not_null(vault[SATELLITE], LINK_KEY)
        .withColumn(LINK_KEY, packed_key)
        .groupBy(LINK_KEY)
        .agg(count("*").alias("rows"), F.sum("cantidad").alias("cantidad"))
    )
    return (
        satellite_totals.join(
            enriched_link.withColumn(LINK_KEY, packed_key).hint("merge"), LINK_KEY
        )
        .groupBy("clave_entidad", "tipo_delito", "anio_mes")
        .agg(F.sum("rows").alias("satellite_rows"), total("cantidad").alias("total"))
    )


def load_state_mart(lake: Lake, date: str | None = None) -> DataFrame:
    """Write the mart for a vault snapshot (latest by default) and return the stored table."""
    date = lake.vault.resolve(date)
    return lake.layer("gold/state_mart", STATE_MART_SCHEMA).write(
        date, state_mart(lake.vault.read(date))
    )
