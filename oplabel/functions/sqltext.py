"""Quoting text values as PostgreSQL string literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_literal(value: Column | str) -> Column:
    """``value`` as a SQL string literal.

    Plain values are wrapped in single quotes with each ``'`` doubled.  A value
    holding a backslash, a line feed or a carriage return is written as an
    escape string ``E'...'`` with backslash as ``\\\\``, line feed as ``\\n``,
    carriage return as ``\\r`` and each ``'`` doubled.  NULL stays NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    doubled = F.replace(v, F.lit("'"), F.lit("''"))
    escaped = F.replace(
        F.replace(F.replace(doubled, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")),
        F.lit("\r"),
        F.lit("\\r"),
    )
    needs_escape = v.contains("\\") | v.contains("\n") | v.contains("\r")
    return F.when(needs_escape, F.concat(F.lit("E'"), escaped, F.lit("'"))).otherwise(
        F.concat(F.lit("'"), doubled, F.lit("'"))
    )
