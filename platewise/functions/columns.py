"""Helpers for passing SQL expression strings to the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per ``name="SQL expression"`` argument, for use in ``agg`` or ``select``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Build a ``sum`` aggregate for each column, aliased to the original column name."""
    return aliased_columns(**{name: f"sum({name})" for name in columns})


def quoted(name: str) -> str:
    """Backtick-quote a column name so that it is safe in SQL, whatever characters it contains."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build a SQL string literal. Braces are also escaped to prevent Spark's ``${name}`` variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def double(number: float) -> str:
    """Build a SQL double literal. Without the suffix, Spark would parse ``1.1`` as a decimal."""
    return f"{float(number)!r}D"
