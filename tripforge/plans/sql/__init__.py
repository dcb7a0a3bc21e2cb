"""Plain SQL statements of what some reports compute, one ``.sql`` file each.

They are written for DuckDB over the same tables registered as views under
their names, and serve as independent statements of the expected results.
"""

from __future__ import annotations

from importlib import resources


def _raw(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def with_silver_rows(statement: str) -> str:
    """``statement`` with the query of the silver rows in place of ``{silver_rows}``."""
    return statement.format(silver_rows=_raw("silver_rows").split("\n", 1)[1])


def reference_sql(name: str) -> str:
    """The statement for report ``name``, with shared sub-queries filled in."""
    return with_silver_rows(_raw(name))
