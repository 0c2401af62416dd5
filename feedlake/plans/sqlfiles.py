"""Load SQL text kept beside the plans."""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).resolve().parent


@cache
def sql_text(name: str) -> str:
    """Text of ``<name>.sql`` from the plans folder."""
    return (_HERE / f"{name}.sql").read_text()
