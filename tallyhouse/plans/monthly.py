"""Build the monthly analytics table from raw files.

Unlike silver, this table applies no data cleansing: text is left as is, missing counts are filled
with 0, and negative sentinel values are preserved.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.periods import period_date
from tallyhouse.functions.text import pad_code
from tallyhouse.operators.reshape import (
    conform_columns,
    fill_null_counts,
    require_columns,
    unpivot_months,
)
from tallyhouse.plans.bronze import (
    validate_headers,
    get_rejected_files_layer,
    report_rejections,
    parse_wide_rows,
)
from tallyhouse.schema import (
    ANALYSIS_YEAR,
    WIDE_TO_LONG_NAMES,
    MONTHLY_SCHEMA,
    MONTHS,
    MUNICIPALITY_CODE_WIDTH,
    STATE_CODE_WIDTH,
    WIDE_SCHEMA,
)
from tallyhouse.session import resolve_utc_time
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.scratch import pin


def to_monthly(
    wide_df: DataFrame, year: int, record_source: str, clock: datetime
) -> DataFrame:
    """Unpivot each wide row for ``year`` into twelve monthly rows, filling null counts with 0."""
    year_df = (
        require_columns(wide_df, WIDE_SCHEMA.names)
        .select(*WIDE_SCHEMA.names)
        .filter(col("ano") == year)
    )
    padded_df = year_df.withColumns(
        {
            "clave_ent": pad_code("clave_ent", STATE_CODE_WIDTH),
            "cvegeo": pad_code("cve_municipio", MUNICIPALITY_CODE_WIDTH),
        }
    )
    long_df = fill_null_counts(
        unpivot_months(padded_df, "incidencia"), "incidencia"
    ).withColumns(
        {
            "fecha": period_date("ano", "mes").cast("timestamp_ntz"),
            "mes": col("mes").cast("bigint"),
            "mes_nombre": lit([month.title() for month in MONTHS])[col("mes") - 1],
            "record_source": lit(record_source),
            "load_date": lit(resolve_utc_time(clock)),
        }
    )
    return conform_columns(long_df, WIDE_TO_LONG_NAMES, MONTHLY_SCHEMA.names)


def load_monthly(
    lake: Lake,
    date: str | None = None,
    year: int = ANALYSIS_YEAR,
    clock: datetime | None = None,
) -> DataFrame:
    """Overwrite the monthly table with one year of a raw release and return the stored table.

    Manifests are ignored. Files with missing or duplicate wide columns are skipped and reported.
    """
    release = lake.raw.release(date)
    validations = pin(validate_headers(release.passages))
    report_rejections(
        validations, get_rejected_files_layer(lake, "monthly"), release.date
    )
    wide_df = parse_wide_rows(release.passages, validations)
    monthly_df = to_monthly(
        wide_df, year, lake.origin.record_source, resolve_utc_time(clock)
    )
    return lake.replace_monthly(monthly_df)
