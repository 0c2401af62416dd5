"""DuckDB SQL stating what several jobs return, used to cross-check them.

Each ``<job>.sql`` file runs in DuckDB over the raw tables registered as
views under their own names (``bikepoint_raw``, ``arrivals_raw``, ...), with
the session time zone set to UTC.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def duckdb_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text, for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
