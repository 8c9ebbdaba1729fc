"""Independent DuckDB statements of what the queries return.

Each ``sql/<query>.sql`` restates one query in DuckDB SQL over the raw tables
registered as views under their table names; ``sql/common.sql`` holds the shared
definitions (clean deliveries, micro-regions, clusters, routes).  They serve as
an executable specification to test the Spark plans against.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
COMMON = "common"


def names() -> list[str]:
    """Queries that have a DuckDB statement."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] != COMMON)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip()


def statement(name: str) -> str:
    """Full DuckDB statement of a query: shared definitions, then the query body."""
    return f"{_read(COMMON)}\nSELECT * FROM (\n{_read(name)}\n) AS q"
