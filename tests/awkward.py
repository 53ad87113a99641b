"""Generate an archive of deliberately corrupted synthetic rows, with nulls in nullable columns."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse import schema
from tallyhouse.schema import LINEAGE_COLUMNS, LONG, MONTHS, TEXT, make_schema
from tests import samples
from tests.samples import HEADER, RECORDS, csv_bytes, make_manifest

SCHEMAS = {
    "downloads": schema.DOWNLOADS_SCHEMA,
    "raw_files": schema.RAW_FILES_SCHEMA,
    "raw_manifests": make_schema(file_id=LONG, body=TEXT),
    "bronze_counts": schema.BRONZE_SCHEMA,
    "silver_counts": schema.SILVER_SCHEMA,
    "quarantine_counts": schema.QUARANTINE_SCHEMA,
    "monthly_counts": schema.MONTHLY_SCHEMA,
    **schema.CONTEXT_TABLE_SCHEMAS,
}

DAYS = ["2025-11-01", "2025-12-31", "2026-01-15", "2026-02-01"]
STATES = ["Norte", "NORTE", " Norte\t", "Sur\xa0\x85Este", "", "Ñandú", "Z"]
TYPES = ["Robo", "Robo", "Robo", "ROBO", " Robo", "Homicidio", "Daßo", ""]
MODES = [
    "Con violencia",
    "Con violencia",
    "con violencia",
    "a|b",
    'dos\r\nlíneas, "citadas"',
]
CODES = [1001, 1001, 1001, 1002, 2001, -7, 1234567, 2**40]
COUNTS = [0, 0, 0, 1, 1, 2, 3, 5, 40, -1, -99, None]
NUMBERS = [
    "1",
    " 7 ",
    "03",
    "+4",
    "-1",
    "x",
    "2.5",
    "1,204",
    "9" * 20,
    "",
    "1e3",
    "\t5",
    "0",
]


def write_archive(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every archive table as Parquet; those missing from ``tables`` are written empty."""
    for name, table_schema in SCHEMAS.items():
        table = samples.make_arrow_table(tables.get(name, []), table_schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    files = _raw_files(rng)
    return {
        "downloads": _downloads(rng),
        "raw_files": files,
        "raw_manifests": _manifests(files),
        "bronze_counts": _add_nulls_duplicates_and_skew(
            rng, [_bronze_row(rng) for _ in range(300)], LINEAGE_COLUMNS
        ),
        "silver_counts": _add_nulls_duplicates_and_skew(
            rng, [_silver_row(rng) for _ in range(4000)], LINEAGE_COLUMNS
        ),
        "quarantine_counts": _add_nulls_duplicates_and_skew(
            rng,
            [_quarantine_row(rng) for _ in range(300)],
            [*LINEAGE_COLUMNS, "exclusion_reason", "mes", "mes_nombre"],
        ),
        "monthly_counts": _add_nulls_duplicates_and_skew(
            rng,
            [_monthly_row(rng) for _ in range(1500)],
            [
                "anio",
                "fecha",
                "incidencia",
                "load_date",
                "mes",
                "mes_nombre",
                "record_source",
            ],
        ),
        "census_areas": [_census_area(rng, area_id) for area_id in range(40)],
        "municipal_links": [_municipal_link(rng, link_id) for link_id in range(25)],
    }


def _add_nulls_duplicates_and_skew(
    rng: random.Random, rows: list[dict], required_columns: list[str]
) -> list[dict]:
    """Inject nulls and duplicates, then skew the data so one row makes up a third of the table."""
    rows = [
        {
            name: value
            for name, value in row.items()
            if name in required_columns or rng.random() > 0.02
        }
        for row in rows
    ]
    rows += rng.choices(rows, k=len(rows) // 10)
    rows += [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _bronze_row(rng: random.Random) -> dict:
    return samples.bronze_row(
        rng.choice(DAYS[1:]),
        ano=rng.choice([2023, 2024, 2025, 2025, 2014, 999, 1000, 10000, -5]),
        clave_ent=rng.choice([1, 2, -3, 123]),
        entidad=rng.choice(STATES),
        cve_municipio=rng.choice(CODES),
        tipo_de_delito=rng.choice(TYPES),
        modalidad=rng.choice([*MODES, " \n "]),
        **{month: rng.choice(COUNTS) for month in MONTHS},
    )


def _silver_row(rng: random.Random) -> dict:
    row = samples.silver_row(
        rng.choice([*DAYS[:3], DAYS[2]]),
        rng.choice([2014, 2022, 2024, 2024, 2025, 2025]),
        rng.randint(1, 12),
        rng.choice(CODES),
        clave_entidad=rng.choice([1, 1, 2]),
        entidad=rng.choice(STATES),
        tipo_delito=rng.choice(TYPES),
        modalidad=rng.choice(MODES),
        cantidad=rng.choice(COUNTS),
    )
    row["municipio"] = rng.choice(
        ["", f"Villa {row['clave_municipio'] % 5 + rng.randint(0, 1)}"]
    )
    anomalies = [
        {"mes": rng.choice([0, 13, -128, 127])},
        {"anio_mes": rng.choice(["", "01", "2025-13", "2025-1", "2025-"])},
        {"subtipo_delito": "Robo a negocio|a", "modalidad": "b"},
        {"cantidad": 10**12},
        {"_record_source": "ESPEJO", "_load_datetime_utc": "2027-01-01T00:00:00+00:00"},
        {"_source_file": "late.csv"},
    ]
    return row | (rng.choice(anomalies) if rng.random() < 0.1 else {})


def _quarantine_row(rng: random.Random) -> dict:
    month = rng.randint(1, 12)
    return _silver_row(rng) | {
        "_ingestion_date": rng.choice([DAYS[0], DAYS[2], "2025-10-01"]),
        "mes": month,
        "mes_nombre": MONTHS[month - 1],
        "cantidad": rng.choice([None, -1]),
        "exclusion_reason": "negative_or_null_cantidad_source_error",
    }


def _monthly_row(rng: random.Random) -> dict:
    return samples.monthly_row(
        rng.choice([*range(1, 12), 0, 13]),
        clave_entidad=rng.choice(["01", "02"]),
        cvegeo=f"{rng.randint(1, 40):05d}",
        entidad=rng.choice(STATES),
        bien_juridico=rng.choice(["La vida", "La familia", "El patrimonio", "la vida"]),
        tipo_delito=rng.choice([*TYPES, *(f"Tipo {i}" for i in range(12))]),
        incidencia=rng.choice(COUNTS) or 0,
    )


def _census_area(rng: random.Random, area_id: int) -> tuple:
    year_and_location = (
        rng.choice([None, 2024, 2025, 2025]),
        1,
        rng.choice([None, 5, *CODES]),
    )
    return (
        area_id,
        area_id // 2,
        *year_and_location,
        rng.choice([None, -1, 0, 50, 50, 700, 10**13]),
        None,
    )


def _municipal_link(rng: random.Random, link_id: int) -> tuple:
    endpoints = rng.choices([None, 5, *CODES], k=2)
    return (
        link_id,
        *endpoints,
        rng.choice([None, False, True]),
        rng.choice([None, -1, 0, 3, 3, 10, 40]),
    )


def _raw_files(rng: random.Random) -> list[tuple]:
    def generate_records(num_columns: int = len(HEADER)) -> list[list]:
        rows = (
            [*record[:2], rng.choice(STATES), *record[3:8], rng.choice(MODES)]
            + rng.choices(NUMBERS, k=15)
            for record in RECORDS * 3
        )
        return [
            row[: num_columns + rng.choice([0, 0, 0, 0, -15, -1, 1])] for row in rows
        ]

    standard_csvs = [
        csv_bytes([HEADER, *generate_records()], rng.choice(["\n", "\r\n"]))
        for _ in range(10)
    ]
    edge_case_files = {
        "empty.csv": b"",
        "blank lines.csv": b"\r\n\n"
        + csv_bytes([HEADER, [], *generate_records(), [], [""], [" "]]),
        "header only.csv": csv_bytes([HEADER]),
        "unended.csv": csv_bytes([HEADER, *generate_records()]).removesuffix(b"\r\n"),
        "shouting+100%.CSV": csv_bytes(
            [[f" {name.upper()}." for name in HEADER], *generate_records()]
        ),
        "_reversed año.txt": csv_bytes([row[::-1] for row in [HEADER, *RECORDS]]),
        "../extra.json": csv_bytes(
            [[*HEADER, "Nota (2ª)", "Nota (2ª)", ""], *generate_records(23)]
        ),
        ".lacking.csv": csv_bytes([HEADER[:-1], *generate_records(20)]),
        "clash[*]:?.csv": csv_bytes([[*HEADER, "ano", "%"], *generate_records(23)]),
        "0.csv": csv_bytes([HEADER, *generate_records()]),
    }
    named_files = [(f"{i}.csv", content) for i, content in enumerate(standard_csvs)] + [
        *edge_case_files.items()
    ]
    files = [(file_id, "2026-05-19", *file) for file_id, file in enumerate(named_files)]
    earlier_files = [
        ("0.csv", standard_csvs[0]),
        ("1.csv", standard_csvs[1]),
        ("gone.csv", standard_csvs[2]),
    ]
    return files + [
        (file_id, "2026-04-16", *file)
        for file_id, file in enumerate(earlier_files, start=100)
    ]


def _manifests(files: list[tuple]) -> list[tuple]:
    overrides = {
        1: {"ingestion_date": "2020-01-01"},
        2: {"file_sha256": None},
        3: {"file_size_bytes": 1},
        4: {"file_size_bytes": "12"},
        5: {"file_sha256": "f" * 64, "file_size_mb": "unknown"},
    }
    bodies = {
        file_id: make_manifest(content, ingestion_date, **overrides.get(file_id, {}))
        for file_id, ingestion_date, _, content in files
    }
    bodies |= {
        6: bodies[6][:-1],
        7: f"[{bodies[7]}]",
        8: bodies[8] + "x",
        999: bodies.pop(9),
    }
    return list(bodies.items())


def _downloads(rng: random.Random) -> list[tuple]:
    offsets = [
        timedelta(microseconds=micros) for micros in (-1, 0, 0, 120_000, 3600 * 10**6)
    ]
    return [
        (
            download_id,
            f"https://{rng.choice(['datos', 'espejo'])}.example/año",
            rng.choice(
                [
                    "a.csv",
                    "A.csv",
                    "b c.csv",
                    "../a.csv",
                    "a.csv.manifest.json",
                    "ñ.csv",
                ]
            ),
            samples.FIXED_TIMESTAMP + rng.choice(offsets),
            rng.choice([b"", b"<html>503</html>", bytes(range(256)) * 128]),
        )
        for download_id in rng.sample(range(100), 40)
    ]
