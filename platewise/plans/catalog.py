"""Discovery of predefined queries and their SQL statements by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from platewise import plans
from platewise.functions.text import WHITE_SPACE

_USES_PREFIX = "-- uses: "


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    subpackages = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    modules = [
        import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load the DuckDB statement for each query that has one. Statements read views named after the input tables.

    A file may start with ``-- uses: a, b`` to declare dependencies on other SQL files, which are
    prepended as common table expressions.
    """
    package_dirs = (
        entry for entry in resources.files(plans).iterdir() if entry.is_dir()
    )
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package_dir in package_dirs
        for file in package_dir.iterdir()
        if file.name.endswith(".sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        first_line = sql_by_name[name].partition("\n")[0]
        direct_deps = (
            first_line.removeprefix(_USES_PREFIX).split(", ")
            if first_line.startswith(_USES_PREFIX)
            else []
        )
        return list(
            dict.fromkeys(
                dep
                for direct_dep in direct_deps
                for dep in [*resolve_dependencies(direct_dep), direct_dep]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in [*resolve_dependencies(name), name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}".replace(
            "$white_space", whitespace_sql
        )

    whitespace_sql = (
        "(" + " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE) + ")"
    )
    return {
        name: build_statement(name)
        for name in discover_queries()
        if name in sql_by_name
    }
