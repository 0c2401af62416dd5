"""The command-line runs, in their own process."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pandas as pd

ROOT = str(Path(__file__).resolve().parents[1])


def _run(*args):
    env = {**os.environ, "PYTHONPATH": ROOT}
    return subprocess.run([sys.executable, "-m", "feedlake", *args], capture_output=True, text=True, env=env, timeout=600)


def test_load_twice_then_refresh_reports_fatal_fetch(data_root, scratch):
    first = _run("load", f"{data_root}/sf0.001", f"{scratch}/lake")
    assert first.returncode == 0, first.stderr[-2000:]
    rows = [line.split("\t") for line in first.stdout.strip().splitlines()]
    assert len(rows) == 11 and all(r[2] == r[3] for r in rows)
    second = _run("load", f"{data_root}/sf0.001", f"{scratch}/lake")
    assert all(line.split("\t")[3] == "0" for line in second.stdout.strip().splitlines())
    refresh = _run("refresh", f"{data_root}/sf0.001", f"{scratch}/work", "--replay")
    assert refresh.returncode == 2
    assert os.path.isdir(f"{scratch}/work/lake/refined/bikepoint/fact_bike")


def test_refresh_requests_listed_pages_and_stops(scratch):
    # made-up feeds behind file addresses: one listed page and one stop
    Path(f"{scratch}/status.json").write_text('[{"id": "L", "name": "Line L", "lineStatuses": []}]')
    Path(f"{scratch}/S1.json").write_text('[{"id": "v1", "vehicleId": "v1", "naptanId": "S1", "lineId": "L", "expectedArrival": "2026-03-09T00:10:00Z"}]')
    pages = {"endpoint_id": [1], "feed": ["tubestatus"], "endpoint": ["page-0"], "url": [f"file://{scratch}/status.json"], "required": [True]}
    os.mkdir(f"{scratch}/raw")
    pd.DataFrame(pages).to_parquet(f"{scratch}/raw/feed_endpoints.parquet")
    pd.DataFrame({"stop_id": ["S1"]}).to_parquet(f"{scratch}/stops.parquet")
    run = _run("refresh", f"{scratch}/raw", f"{scratch}/work", "--stops", f"{scratch}/stops.parquet", "--stop-url", f"file://{scratch}/%s.json")
    assert run.returncode == 0, run.stderr[-2000:]
    assert "arrivals\tfact_arrival\t1\t1" in run.stdout.splitlines()
