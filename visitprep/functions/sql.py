"""Helpers for building safely escaped SQL expressions.

Operators that repeat an expression over many columns write it as SQL text, which takes one JVM call
where the equivalent ``Column`` tree takes dozens.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def literal(text: str) -> str:
    """Return text as a SQL string constant. Hex encoding stops quotes, backslashes and ``${...}`` from being parsed."""
    if text.replace("_", "").isalnum():
        return f"'{text}'"
    return f"string(X'{text.encode().hex()}')"


def row_count(weight_col: str | None, where: str | None = None) -> str:
    """Build a SQL aggregate that counts rows, weighted by ``weight_col`` if given."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return (
        f"coalesce(sum({quote_identifier(weight_col)}){filter_clause}, 0)"
        if weight_col
        else f"count(*){filter_clause}"
    )


def as_column(column: Column | str) -> Column:
    """Convert an exact column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(quote_identifier(column)) if isinstance(column, str) else column
