"""Reference SQL for DuckDB: what a query returns, stated over the tables as views.

Each ``sql/NAME.sql`` file states the result of the job of the same name in
plain SQL over views named after the tables, with RE2 regular expressions as
the catalog's patterns are written.  Tests run them in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("oplabel.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
