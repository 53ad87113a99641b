"""Registry of named queries and the independent DuckDB reference SQL for most of them.

A named query is a public function taking ``(spark, data_dir)`` in a package's ``queries`` module.
Its reference SQL, if any, is in ``sql/NAME.sql`` next to that module, where ``$other`` expands to
the SQL of that name as a subquery. The SQL is used by the tests and is kept in the source tree but
not installed with the package.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "plans",
    "quality",
    "vault",
    "history",
    "analytics",
    "models",
    "streaming",
    "sources",
    "operators",
    "functions",
)


def get_named_queries() -> dict[str, Query]:
    """Return all named queries keyed by name, in ``AREAS`` order."""
    modules = (importlib.import_module(f"tallyhouse.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_sql_files() -> dict[str, Traversable]:
    """Return the SQL files for queries and shared subqueries, keyed by name."""
    sql_dirs = (files(f"tallyhouse.{area}") / "sql" for area in AREAS)
    sql_files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    return {file.name.removesuffix(".sql"): file for file in sql_files}


def load_equivalent_sql(name: str) -> str:
    """Load a reference SQL statement over an archive's tables, inlining its shared subqueries."""
    sql = find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{load_equivalent_sql(match[1])})", sql
    )
