"""Sidecar JSON manifests that record each raw file's size, checksum and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.numbers import bytes_to_mib
from tallyhouse.schema import MANIFEST_SCHEMA

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_size_and_checksum(files_df: DataFrame) -> DataFrame:
    """Add the size and SHA-256 checksum of each file's ``content``, using manifest field names."""
    size_bytes = octet_length("content").cast("bigint")
    return files_df.withColumns(
        {
            "file_size_bytes": size_bytes,
            "file_size_mb": bytes_to_mib(size_bytes),
            "file_sha256": sha2("content", 256),
        }
    )


def manifest_to_json() -> Column:
    """Serialize a row's ten manifest columns as a pretty-printed JSON object."""
    return to_json(struct(*MANIFEST_SCHEMA.names), {"pretty": "true"})


def parse_manifests(manifests_df: DataFrame) -> DataFrame:
    """Replace the JSON ``body`` column with a parsed ``manifest`` struct.

    A field is null if it is missing or has the wrong type. All fields are null unless the body is
    exactly one complete JSON object.
    """
    # from_json ignores anything after the first value; wrap the body in an array to detect that.
    is_single_value = json_array_length(concat(lit("["), "body", lit("]"))) == 1
    manifest = when(
        is_single_value, from_json("body", MANIFEST_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    return manifests_df.withColumn("manifest", manifest).drop("body")
