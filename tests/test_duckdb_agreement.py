"""Every job with DuckDB SQL returns the same multiset of rows as that SQL."""

from __future__ import annotations

import importlib

import pytest

from feedlake.plans.duckdb import duckdb_sql
from tests.compare import assert_same_rows, duckdb_frame

PLAN_MODULES = [
    "feedlake.plans.mart_tables",
    "feedlake.plans.reports",
    "feedlake.plans.inventory",
    "feedlake.plans.fetching",
    "feedlake.plans.integrity",
    "feedlake.plans.learning",
    "feedlake.plans.loads",
    "feedlake.plans.service",
]


def _job(name):
    for mod_name in PLAN_MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(duckdb_sql()))
def test_job_matches_duckdb(spark, data_root, name, scale):
    raw_dir = f"{data_root}/{scale}"
    expected = duckdb_frame(duckdb_sql()[name], raw_dir)
    assert_same_rows(_job(name)(spark, raw_dir), expected, f"{name}@{scale}")
