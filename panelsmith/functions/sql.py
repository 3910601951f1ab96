"""Quoting helpers for expressions that are clearer or cheaper to build as SQL strings."""

from __future__ import annotations


def identifier(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float) -> str:
    """Format a string or number as a SQL literal. Floats become doubles, not decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"CAST('{value}' AS DOUBLE)" if isinstance(value, float) else str(value)
