"""Text cleaning, label formatting and header normalization."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    format_string,
    lit,
    lower,
    regexp_replace,
    replace,
    translate,
    trim,
    upper,
    when,
)

from tallyhouse.functions.columns import ColumnLike, as_column

_NAME_SEPARATORS = "[^a-z0-9]+"


def clean_text(text: ColumnLike) -> Column:
    """Collapse Unicode whitespace to single spaces and trim, preserving case and accents."""
    return trim(regexp_replace(as_column(text).cast("string"), r"(?U)\s+", " "))


def upper_case(text: ColumnLike) -> Column:
    """Convert to uppercase without Spark's default expansion of ``ß`` to ``SS``."""
    return upper(replace(text, lit("ß"), lit("ẞ")))


def pad_code(code: ColumnLike, width: int) -> Column:
    """Zero-pad an integer to ``width``, sign first. Longer codes and nulls are preserved."""
    return when(as_column(code).isNotNull(), format_string(f"%0{width}d", code))


def place_label(municipality: ColumnLike, state: ColumnLike) -> Column:
    """Format as ``Municipality (State)`` to disambiguate municipalities with the same name."""
    return concat(municipality, lit(" ("), state, lit(")"))


def _to_ascii(text: str) -> str:
    return "".join(filter(str.isascii, unicodedata.normalize("NFKD", text)))


def snake_name(header: str) -> str:
    """A header as an ASCII snake_case column name: ``Cve. Municipio`` gives ``cve_municipio``."""
    return "_".join(filter(None, re.split(_NAME_SEPARATORS, _to_ascii(header).lower())))


def snake_case(text: ColumnLike) -> Column:
    """Apply the ``snake_name`` rules to a column of Latin-1 text, such as raw file headers."""
    ascii_map = {chr(code): _to_ascii(chr(code)) for code in range(0x80, 0x100)}
    char_map = {
        char: ascii_text
        for char, ascii_text in ascii_map.items()
        if len(ascii_text) == 1
    }
    text = translate(text, "".join(char_map), "".join(char_map.values()))
    for char, ascii_text in ascii_map.items():
        if len(ascii_text) > 1:
            text = replace(text, lit(char), lit(ascii_text))
    text = lower(regexp_replace(text, r"[^\x00-\x7F]", ""))
    return btrim(regexp_replace(text, _NAME_SEPARATORS, "_"), lit("_"))
