"""Vault table definitions and hash key expressions."""

from dataclasses import dataclass

from pyspark.sql import Column

from tallyhouse.functions.columns import ColumnLike
from tallyhouse.functions.hashing import case_blind_key, hash_key, hashdiff, joined_key
from tallyhouse.schema import OFFENCE_LEVELS


@dataclass(frozen=True)
class Hub:
    """A hub definition: the silver columns that form its business key and the columns it stores."""

    name: str
    hashkey: str
    prefix: str
    key_columns: tuple[str, ...]
    columns: tuple[str, ...]
    sorted_by: tuple[str, ...]
    case_blind: bool = False

    def business_key(self) -> Column:
        return (case_blind_key if self.case_blind else joined_key)(*self.key_columns)

    def hash(self) -> Column:
        """Return the hash key expression for a silver row, aliased to the hub's hash key column."""
        return hash_key(self.prefix, self.business_key()).alias(self.hashkey)


# Table names, key names and hash prefixes are part of the storage format.
STATE_HUB = Hub(
    name="hub_entidad",
    hashkey="entidad_hashkey",
    prefix="ENTIDAD",
    key_columns=("clave_entidad_str",),
    columns=("clave_entidad", "clave_entidad_str", "entidad"),
    sorted_by=("clave_entidad",),
)
MUNICIPALITY_HUB = Hub(
    name="hub_municipio",
    hashkey="municipio_hashkey",
    prefix="MUNICIPIO",
    key_columns=("clave_municipio_str",),
    columns=("clave_municipio", "clave_municipio_str", "municipio", *STATE_HUB.columns),
    sorted_by=("clave_municipio",),
)
OFFENCE_HUB = Hub(
    name="hub_delito",
    hashkey="delito_hashkey",
    prefix="DELITO",
    key_columns=OFFENCE_LEVELS,
    columns=OFFENCE_LEVELS,
    sorted_by=OFFENCE_LEVELS,
    case_blind=True,
)
PERIOD_HUB = Hub(
    name="hub_periodo",
    hashkey="periodo_hashkey",
    prefix="PERIODO",
    key_columns=("anio_mes",),
    columns=("anio", "mes", "anio_mes", "fecha_periodo"),
    sorted_by=("anio", "mes"),
)
LINK = "link_municipio_delito_periodo"
LINK_KEY = "municipio_delito_periodo_lnk_hashkey"
LINK_PREFIX = "L_MDP"
SATELLITE = "sat_incidencia_mensual"
HASHDIFF_PREFIX = "SAT_INCIDENCIA"

HUBS = (STATE_HUB, MUNICIPALITY_HUB, OFFENCE_HUB, PERIOD_HUB)
LINKED_HUBS = (MUNICIPALITY_HUB, OFFENCE_HUB, PERIOD_HUB)
LINKED_KEYS = tuple(hub.hashkey for hub in LINKED_HUBS)
TABLES = (*(hub.name for hub in HUBS), LINK, SATELLITE)

# Maps silver lineage columns to their audit column names in the hubs and the link.
AUDIT_COLUMN_MAP = {
    "_load_datetime_utc": "load_datetime_utc",
    "_record_source": "record_source",
}


def link_hash() -> Column:
    """Return the link hash key expression. Requires the three linked hub key columns."""
    return hash_key(LINK_PREFIX, *LINKED_KEYS).alias(LINK_KEY)


def count_hashdiff(count_column: ColumnLike = "cantidad") -> Column:
    """Return the satellite's ``hashdiff`` expression, which depends only on the count."""
    return hashdiff(HASHDIFF_PREFIX, count_column).alias("hashdiff")
