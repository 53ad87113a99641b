"""Schemas and column names for every layer.

Columns keep the publisher's Spanish names: entidad (state), municipio (municipality), clave
(code), delito (offence), bien_juridico (legal interest harmed), and cantidad or incidencia
(count).
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The publisher's month columns in calendar order, and their short labels in reports.
MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)
MONTH_LABELS = (
    "Ene",
    "Feb",
    "Mar",
    "Abr",
    "May",
    "Jun",
    "Jul",
    "Ago",
    "Sep",
    "Oct",
    "Nov",
    "Dic",
)

OFFENCE_LEVELS = ("bien_juridico", "tipo_delito", "subtipo_delito", "modalidad")

# Long tables have one row (cell) per month, municipality and offence class; wide rows cover a year.
GRAIN = ("anio", "mes", "clave_municipio", *OFFENCE_LEVELS)
YEAR_GRAIN = ("anio", "clave_municipio", *OFFENCE_LEVELS)

SNAPSHOT_DATE = "_ingestion_date"
LINEAGE_COLUMNS = (
    "_record_source",
    "_load_datetime_utc",
    "_source_file",
    "_source_file_sha256",
    SNAPSHOT_DATE,
)

# Maps wide-format column names to their long-format equivalents.
WIDE_TO_LONG_NAMES = {
    "ano": "anio",
    "clave_ent": "clave_entidad",
    "cve_municipio": "clave_municipio",
    "bien_juridico_afectado": "bien_juridico",
    "tipo_de_delito": "tipo_delito",
    "subtipo_de_delito": "subtipo_delito",
}

STATE_CODE_WIDTH = 2
MUNICIPALITY_CODE_WIDTH = 5
FIRST_YEAR = 2015
ANALYSIS_YEAR = 2025


@dataclass(frozen=True)
class SourceMetadata:
    """Source system and dataset identifiers recorded in manifests, lineage and reports."""

    source_system: str = "REGISTRO"
    dataset_name: str = "incidencia_delictiva_municipal"
    record_source: str = "REGISTRO"


@dataclass(frozen=True)
class Expectations:
    """Completeness thresholds for a release, used by the quality and vault gates."""

    first_year: int = FIRST_YEAR
    states: int = 32
    min_municipalities: int = 2400
    periods: int = 132


TEXT = StringType()
LONG = LongType()
INT = IntegerType()
BYTE = ByteType()
DOUBLE = DoubleType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DOWNLOADS_SCHEMA = make_schema(
    download_id=LONG,
    source_url=TEXT,
    raw_filename=TEXT,
    fetched_at=TimestampType(),
    content=BinaryType(),
)

RAW_FILES_SCHEMA = make_schema(
    file_id=LONG, ingestion_date=TEXT, raw_filename=TEXT, content=BinaryType()
)

MANIFEST_SCHEMA = make_schema(
    source_system=TEXT,
    dataset_name=TEXT,
    source_url=TEXT,
    raw_filename=TEXT,
    ingestion_datetime_utc=TEXT,
    ingestion_date=TEXT,
    file_size_bytes=LONG,
    file_size_mb=DOUBLE,
    file_sha256=TEXT,
    record_source=TEXT,
)

WIDE_SCHEMA = make_schema(
    ano=LONG,
    clave_ent=LONG,
    entidad=TEXT,
    cve_municipio=LONG,
    municipio=TEXT,
    bien_juridico_afectado=TEXT,
    tipo_de_delito=TEXT,
    subtipo_de_delito=TEXT,
    modalidad=TEXT,
    **dict.fromkeys(MONTHS, LONG),
)

BRONZE_SCHEMA = StructType(
    [*WIDE_SCHEMA, *make_schema(**dict.fromkeys(LINEAGE_COLUMNS, TEXT))]
)

# Join key linking a value from an extra source column to its bronze row.
BRONZE_ROW_KEY = (
    "ano",
    "cve_municipio",
    *WIDE_SCHEMA.names[5:9],
    "_source_file",
    SNAPSHOT_DATE,
)

EXTRA_VALUES_SCHEMA = make_schema(
    file_id=TEXT,
    record_no=LONG,
    position=INT,
    header=TEXT,
    column_name=TEXT,
    value=TEXT,
    **{name: BRONZE_SCHEMA[name].dataType for name in BRONZE_ROW_KEY},
)

SILVER_SCHEMA = make_schema(
    anio=INT,
    mes=BYTE,
    anio_mes=TEXT,
    fecha_periodo=DateType(),
    clave_entidad=LONG,
    clave_entidad_str=TEXT,
    entidad=TEXT,
    clave_municipio=LONG,
    clave_municipio_str=TEXT,
    municipio=TEXT,
    **dict.fromkeys(OFFENCE_LEVELS, TEXT),
    cantidad=LONG,
    **dict.fromkeys(LINEAGE_COLUMNS, TEXT),
)

QUARANTINE_SCHEMA = make_schema(
    anio=INT,
    clave_entidad=LONG,
    entidad=TEXT,
    clave_municipio=LONG,
    municipio=TEXT,
    **dict.fromkeys(OFFENCE_LEVELS, TEXT),
    **dict.fromkeys(LINEAGE_COLUMNS, TEXT),
    mes_nombre=TEXT,
    cantidad=LONG,
    mes=BYTE,
    clave_entidad_str=TEXT,
    clave_municipio_str=TEXT,
    exclusion_reason=TEXT,
)

MONTHLY_SCHEMA = make_schema(
    anio=LONG,
    fecha=TimestampNTZType(),
    mes=LONG,
    mes_nombre=TEXT,
    clave_entidad=TEXT,
    cvegeo=TEXT,
    entidad=TEXT,
    municipio=TEXT,
    **dict.fromkeys(OFFENCE_LEVELS, TEXT),
    incidencia=LONG,
    record_source=TEXT,
    load_date=TimestampType(),
)

# Municipal reference data from sources other than the registry.
CONTEXT_TABLE_SCHEMAS = {
    "census_areas": make_schema(
        census_id=LONG,
        area_id=LONG,
        anio=INT,
        clave_entidad=LONG,
        clave_municipio=LONG,
        population=LONG,
        businesses=LONG,
    ),
    "municipal_links": make_schema(
        link_id=LONG,
        municipio_a=LONG,
        municipio_b=LONG,
        shares_border=BooleanType(),
        road_km=LONG,
    ),
}
