"""Command-line runs.

``python -m feedlake refresh RAW_DIR WORK_DIR`` requests every endpoint listed in
``RAW_DIR``, saves raw snapshots, builds the three marts over all raw history and
loads them into ``WORK_DIR/lake``; a failed required endpoint ends the run with an
error after everything else is saved and loaded.  ``--stops`` names a Parquet
table with a ``stop_id`` column, and ``--stop-url`` the address of a stop's
arrivals with ``%s`` for its id; both add one request per stop.  ``--replay``
takes the responses stored in ``RAW_DIR`` instead of requesting any.

``python -m feedlake load RAW_DIR LAKE_DIR`` loads the marts from the raw
tables alone.

``python -m feedlake stream RAW_ZONE WORK_DIR`` keeps ``WORK_DIR/lake``
current from the JSON snapshot files under ``RAW_ZONE/raw/<feed>``, every
``--every`` (15 minutes by default), with checkpoints under
``WORK_DIR/checkpoints`` and malformed files listed under ``WORK_DIR/unreadable``; ``--once`` processes what has landed and stops.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from pyspark.sql import functions as F

from feedlake.plans.fetching import refresh_lake, refresh_live
from feedlake.plans.loads import load_marts, read_raw_feeds
from feedlake.session import build_session
from feedlake.sources.fetch import FatalFetchError, endpoint_list
from feedlake.sources.raw import read_endpoints
from feedlake.streaming.lake import refresh_from_files


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedlake")
    parser.add_argument("command", choices=["refresh", "load", "stream"])
    parser.add_argument("raw_dir")
    parser.add_argument("work_dir")
    parser.add_argument("--master", default=None, help="leave unset under spark-submit")
    parser.add_argument("--every", default="15 minutes")
    parser.add_argument("--once", action="store_true")
    parser.add_argument("--replay", action="store_true")
    parser.add_argument("--stops")
    parser.add_argument("--stop-url")
    args = parser.parse_args(argv)
    if bool(args.stops) != bool(args.stop_url):
        parser.error("--stops and --stop-url belong together")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = build_session(args.master)
    try:
        if args.command == "stream":
            refresh_from_files(spark, args.raw_dir, args.work_dir, args.once, args.every)
            return 0
        if args.command == "refresh" and args.replay:
            counts = refresh_lake(spark, args.raw_dir, args.work_dir, f"{args.work_dir}/lake", raise_on_fatal=True)
        elif args.command == "refresh":
            endpoints = read_endpoints(spark, args.raw_dir)
            if args.stops:
                endpoints = endpoint_list(endpoints, spark.read.parquet(args.stops), args.stop_url)
            requests = endpoints.withColumn("requested_at", F.lit(dt.datetime.now(dt.timezone.utc)))
            counts = refresh_live(spark, requests, args.work_dir, f"{args.work_dir}/lake", args.raw_dir)
        else:
            counts = load_marts(spark, read_raw_feeds(spark, args.raw_dir), args.work_dir)
        for c in counts:
            print(f"{c.feed}\t{c.table_name}\t{c.batch_rows}\t{c.new_rows}")
        return 0
    except FatalFetchError as exc:
        logging.getLogger("feedlake").error("%s", exc)
        return 2
    except Exception:
        logging.getLogger("feedlake").exception("run failed")
        raise
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
