"""Look up the library's queries and their SQL definitions by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Mapping
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent
_QUERY_PACKAGES = ("plans", "models", "jobs")


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return a module's public functions that take ``(spark, data_dir)``, excluding ``read_*``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith(("_", "read_"))
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries in the library, sorted by name."""
    queries = {}
    for name in _QUERY_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries |= get_module_queries(importlib.import_module(module.name))
    return dict(sorted(queries.items()))


def find_sql_files() -> dict[str, Path]:
    """Return the paths of the library's SQL files, keyed by file stem."""
    return {path.stem: path for path in _ROOT.glob("*/sql/*.sql")}


def build_standalone_sql(
    statement: str, sql_files: Mapping[str, Path] | None = None
) -> str:
    """Prepend a statement's SQL file dependencies as common table expressions (CTEs).

    A ``-- uses: a, b`` directive declares dependencies. A ``-- replaces: table = c`` directive
    substitutes the result of file ``c`` for an input table in all of them.
    """
    sql_files, ctes = sql_files or find_sql_files(), {}

    def parse_directive(directive: str, sql: str) -> list[str]:
        lines = re.findall(rf"^-- {directive}: (.+)$", sql, re.MULTILINE)
        return [item for line in lines for item in line.split(", ")]

    def add_cte(name: str, source: str) -> None:
        if name not in ctes:
            sql = sql_files[source].read_text(encoding="utf-8")
            for dependency in parse_directive("uses", sql):
                add_cte(dependency, dependency)
            ctes[name] = f"{name} AS (\n{sql})"

    for replacement in parse_directive("replaces", statement):
        add_cte(*replacement.split(" = "))
    for dependency in parse_directive("uses", statement):
        add_cte(dependency, dependency)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"


def get_sql_definition(name: str) -> str:
    """Return a query's equivalent DuckDB SQL, written against views of the input tables."""
    return build_standalone_sql(find_sql_files()[name].read_text(encoding="utf-8"))
