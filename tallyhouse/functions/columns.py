"""Helpers for building column and SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def prevent_inlining(column: Column) -> Column:
    """Wrap a column in a no-op generator to prevent inlining. Use it in a separate ``select``.

    The optimizer inlines a projected expression wherever a downstream filter references it,
    including inside higher-order array functions. It does not inline generator output.
    """
    return explode(array(column))


def quoted(name: str) -> str:
    """``name`` as an identifier, so that ``Cve. Municipio`` is not read as a struct's field."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
