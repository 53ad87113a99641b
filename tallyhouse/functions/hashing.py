"""Business keys and their SHA-256 hash keys.

Key parts are joined with ``|`` without escaping. A null part makes the whole key null, so vault
validation can detect incomplete keys that would otherwise produce valid-looking hashes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    sha2,
    trim,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnLike, as_column
from tallyhouse.functions.text import upper_case


def joined_key(first: ColumnLike, *others: ColumnLike) -> Column:
    """Concatenate key parts with ``|``. Unlike ``concat_ws``, return null if any part is null."""
    separator = lit("|")
    return concat(first, *(expr for part in others for expr in (separator, part)))


def case_blind_key(*parts: ColumnLike) -> Column:
    """Build a case-insensitive key by trimming and upper-casing each part."""
    return joined_key(*(upper_case(trim(part)) for part in parts))


def hash_key(prefix: str, *parts: ColumnLike) -> Column:
    """Return the lowercase hex SHA-256 of ``prefix|part|...``. The prefix namespaces the key."""
    return sha2(joined_key(lit(prefix), *parts), 256)


def hashdiff(prefix: str, *measures: ColumnLike) -> Column:
    """Hash integer measures, cast to decimal strings, for change detection."""
    return hash_key(
        prefix, *(as_column(measure).cast("string") for measure in measures)
    )


def pack_hash_key(hex_key: ColumnLike) -> Column:
    """Decode a valid hash key to 32 bytes; pad invalid keys past 32 bytes to avoid collisions."""
    key = as_column(hex_key)
    decoded = when((octet_length(key) == 64) & (key == lower(key)), unhex(key))
    return coalesce(decoded, concat(lit(bytes(33)), key.cast("binary")))


def fingerprint(*columns: ColumnLike) -> Column:
    """Compute a 64-bit hash for sketches that is sensitive to which columns are null."""
    return xxhash64(*columns, *(as_column(column).isNull() for column in columns))
