"""SQL statements of what some queries return, kept beside the jobs as an independent check.

Each ``sql/<query>.sql`` file states the query's result in plain SQL over the input tables
registered as views under their own names (for example in DuckDB).
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def sql_statements() -> dict[str, str]:
    """Query name -> SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[: -len(".sql")]] = fh.read()
    return out
