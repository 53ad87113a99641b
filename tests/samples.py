"""Sample data and helpers for tests. All locations, counts and data errors are synthetic."""

import csv
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schema import MONTHS
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.snapshots import SnapshotTable

INGESTION_DATE = "2026-01-15"
FIXED_TIMESTAMP = datetime(2026, 1, 15, tzinfo=UTC)

HEADER = [
    "Año",
    "Clave_Ent",
    "Entidad",
    "Cve. Municipio",
    "Municipio",
    "Bien jurídico afectado",
    "Tipo de delito",
    "Subtipo de delito",
    "Modalidad",
    *(month.title() for month in MONTHS),
]

_THEFT = ["El patrimonio", "Robo", "Robo a negocio"]
_AGUASCALIENTES = [1, "Aguascalientes", 1001, "Aguascalientes"]

# Four records covering a negative count, an empty cell, extra spaces, a quoted comma and all zeros.
RECORDS = [
    [2025, *_AGUASCALIENTES, *_THEFT, "Con violencia", *range(1, 13)],
    [2025, 11, "Guanajuato", 11020, "León", "La vida", "Homicidio", "Homicidio doloso"]
    + ["Con arma de fuego", 5, 5, -1, *[5] * 9],
    [2025, 11, " Guanajuato ", 11020, "León", "El   patrimonio", *_THEFT[1:]]
    + ["Con violencia", 10, "", *[10] * 10],
    [2024, *_AGUASCALIENTES, *_THEFT, "Cables, tubos y otros", *[0] * 12],
]


def csv_bytes(rows: list[list], line_terminator: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode("latin-1")


def make_manifest(content: bytes, day: str = INGESTION_DATE, **overrides) -> str:
    fields = {
        "ingestion_date": day,
        "file_size_bytes": len(content),
        "file_sha256": hashlib.sha256(content).hexdigest(),
        "record_source": "REGISTRO",
    }
    return json.dumps(fields | overrides, indent=2)


def write_raw_file(
    lake: Lake,
    file_name: str,
    content: bytes,
    day: str = INGESTION_DATE,
    manifest: str | bool = True,
) -> None:
    """Write a file directly to the raw zone with a valid manifest, a custom one or none."""
    partition_dir = Path(lake.raw.path(day))
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / file_name).write_bytes(content)
    if manifest:
        manifest_text = make_manifest(content, day) if manifest is True else manifest
        (partition_dir / f"{file_name}.manifest.json").write_text(manifest_text)


def lineage(day: str = INGESTION_DATE) -> dict:
    return {
        "_record_source": "REGISTRO",
        "_load_datetime_utc": f"{day}T00:00:00+00:00",
        "_source_file": f"ingestion_date={day}/a.csv",
        "_source_file_sha256": "0" * 64,
        "_ingestion_date": day,
    }


def bronze_row(day: str = INGESTION_DATE, **overrides) -> dict:
    row = {
        "ano": 2025,
        "clave_ent": 1,
        "entidad": "Norte",
        "cve_municipio": 1001,
        "municipio": "Villa",
        "bien_juridico_afectado": "El patrimonio",
        "tipo_de_delito": "Robo",
        "subtipo_de_delito": "Robo a negocio",
        "modalidad": "Con violencia",
    }
    return row | dict.fromkeys(MONTHS, 1) | lineage(day) | overrides


def silver_row(
    day: str = INGESTION_DATE,
    anio: int = 2025,
    mes: int = 1,
    code: int = 1001,
    **overrides,
) -> dict:
    row = {
        "anio": anio,
        "mes": mes,
        "anio_mes": f"{anio}-{mes:02d}",
        "fecha_periodo": date(anio, min(max(mes, 1), 12), 1),
        "clave_entidad": 1,
        "clave_entidad_str": "01",
        "entidad": "Norte",
        "clave_municipio": code,
        "clave_municipio_str": f"{code:05d}",
        "municipio": "Villa",
        "bien_juridico": "El patrimonio",
        "tipo_delito": "Robo",
        "subtipo_delito": "Robo a negocio",
        "modalidad": "Con violencia",
        "cantidad": 1,
    }
    return row | lineage(day) | overrides


def silver_series(
    counts: list[int | None], first_year: int = 2020, **overrides
) -> list[dict]:
    """Build silver rows for consecutive months starting in January, skipping None counts."""
    return [
        silver_row(
            anio=first_year + offset // 12,
            mes=offset % 12 + 1,
            cantidad=count,
            **overrides,
        )
        for offset, count in enumerate(counts)
        if count is not None
    ]


def monthly_row(mes: int = 1, **overrides) -> dict:
    row = {
        "anio": 2025,
        "fecha": datetime(2025, (mes - 1) % 12 + 1, 1),
        "mes": mes,
        "mes_nombre": MONTHS[(mes - 1) % 12].title(),
        "clave_entidad": "01",
        "cvegeo": "01001",
        "entidad": "Norte",
        "municipio": "Villa",
        "bien_juridico": "El patrimonio",
        "tipo_delito": "Robo",
        "subtipo_delito": "Robo a negocio",
        "modalidad": "Con violencia",
        "incidencia": 1,
        "record_source": "REGISTRO",
        "load_date": FIXED_TIMESTAMP,
    }
    return row | overrides


def make_arrow_table(rows: list[dict] | list[tuple], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(rows: list[dict] | list[tuple], schema: StructType | str) -> DataFrame:
    """Create a DataFrame in the active SparkSession."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), schema)


def layer(rows: list[dict], schema: StructType) -> SnapshotTable:
    """Build a SnapshotTable with one snapshot for each ingestion date in the rows."""
    return SnapshotTable(make_df(rows, schema))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(df))


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, to detect rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def shuffled_rows() -> Iterator[list[int]]:
    """Yield a list that is populated on exit with each stage's shuffle write record count."""
    sc = SparkSession.active().sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    counts += (
        store.lastStageAttempt(stage.stageId).shuffleWriteRecords() for stage in stages
    )


def full_year_rows(num_municipalities: int, day: str = INGESTION_DATE) -> list[dict]:
    """Build silver rows covering all twelve months for each municipality."""
    return [
        silver_row(day, mes=mes, code=code)
        for code in range(num_municipalities)
        for mes in range(1, 13)
    ]
