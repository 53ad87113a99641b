"""Canonicalize spelling variants so that each state or offence is ranked as a single entity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    nullif,
    struct,
    translate,
)

from tallyhouse.functions.text import clean_text, snake_case
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import pin


def build_spelling_catalog(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``spelling`` in ``columns`` with its ``occurrences`` and ``canonical`` form.

    Spellings are grouped if they differ only in case, accents, spacing or punctuation, or by
    ``ß`` mis-decoded from ``á`` (wrong code page). The canonical form is the most frequent
    spelling, cleaned. Spellings with no Latin letters or digits match only if equal after cleaning.
    """
    values = df.unpivot([], list(columns), "column_name", "spelling").filter(
        "spelling IS NOT NULL"
    )
    normalized = nullif(snake_case(translate("spelling", "ß", "á")), lit(""))
    spellings = pin(
        values.groupBy("column_name", "spelling")
        .agg(count("*").alias("occurrences"))
        .withColumn("name", coalesce(normalized, clean_text("spelling")))
    )
    most_frequent = min_by("spelling", struct(-col("occurrences"), "spelling"))
    canonical_names = spellings.groupBy("column_name", "name").agg(
        clean_text(most_frequent).alias("canonical")
    )
    return lookup_join(spellings, canonical_names, ["column_name", "name"]).drop("name")


def canonicalize_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value in ``columns`` with its canonical spelling."""
    catalog = build_spelling_catalog(df, columns)
    result = df
    for column in columns:
        mapping = catalog.filter(col("column_name") == column).select(
            "spelling", "canonical"
        )
        joined = lookup_join(
            result, mapping.toDF(column, "_canonical"), [column], "left"
        )
        result = joined.withColumn(column, col("_canonical")).select(*df.columns)
    return result
