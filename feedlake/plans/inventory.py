"""Raw-zone bookkeeping: which snapshot files exist, when they landed, gaps,
late and re-saved files, repeated records, and a columnar archive of history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from feedlake.session import ensure_utc, new_work_dir
from feedlake.sources.raw import FEEDS, read_feed

# Capture runs happen every 15 minutes.
CAPTURE_INTERVAL_MINUTES = 15
# A file is late when it lands more than this after capture.
LATE_AFTER_SECONDS = 3600
# A re-save is captured 1 to 60 seconds after the file it copies.
RESAVE_MIN_SECONDS = 1
RESAVE_MAX_SECONDS = 60
# Columns describing a file rather than a record.
FILE_COLUMNS = ("snapshot_file", "snapshot_ts", "landed_at")


def _seconds_between(later, earlier):
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("long")


def file_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """(feed, snapshot_file, snapshot_ts, landed_at) for every raw row of every feed."""
    ensure_utc(spark)
    parts = [
        read_feed(spark, raw_dir, feed).select(F.lit(feed).alias("feed"), *FILE_COLUMNS) for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, parts)


def folder_of(path_col: str = "snapshot_file") -> F.Column:
    """The stop folder of an arrivals path (the segment after raw/arrivals/), else null."""
    seg = F.regexp_extract(F.col(path_col), r"(?:^|/)raw/arrivals/([^/]+)/", 1)
    return F.when((F.col("feed") == "arrivals") & (seg != ""), seg)


def inventory(rows: DataFrame) -> DataFrame:
    """One row per (feed, snapshot_file) with capture and landing times, delay and record count."""
    per_file = rows.groupBy("feed", "snapshot_file").agg(
        F.min("snapshot_ts").alias("snapshot_ts"), F.min("landed_at").alias("landed_at"), F.count("*").alias("records")
    )
    return per_file.select(
        "feed", "snapshot_file", folder_of().alias("folder"), "snapshot_ts", "landed_at",
        _seconds_between(F.col("landed_at"), F.col("snapshot_ts")).alias("delay_seconds"), "records",
    )


def snapshot_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalogue of raw snapshot files across the three feeds."""
    return inventory(file_rows(spark, raw_dir))


def capture_gaps(inv: DataFrame, interval_minutes: int = CAPTURE_INTERVAL_MINUTES) -> DataFrame:
    """Capture slots with no file, per (feed, folder) source.

    Slots run every ``interval_minutes`` over whole capture weeks (Monday
    00:00 UTC) from the week of the earliest file to the end of the week of the
    latest.  Each source expands only its own slot list, so the work is
    sources x slots, never files x slots.
    """
    step = F.expr(f"INTERVAL {interval_minutes} MINUTES")
    first = inv.select(F.date_trunc("week", F.min("snapshot_ts"))).scalar()
    last = inv.select(F.date_trunc("week", F.max("snapshot_ts")) + F.expr("INTERVAL 7 DAYS")).scalar()
    sources = inv.select("feed", "folder").distinct()
    slots = sources.select("feed", "folder", F.explode(F.sequence(first, last - step, step)).alias("slot_start"))
    slot_seconds = interval_minutes * 60
    covered = inv.select(
        "feed", "folder",
        F.timestamp_seconds(F.floor(F.unix_seconds("snapshot_ts") / slot_seconds) * slot_seconds).alias("slot_start"),
    ).distinct()
    cond = [slots[c].eqNullSafe(covered[c]) for c in ("feed", "folder", "slot_start")]
    return slots.join(covered, cond, "left_anti")


def snapshot_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missed 15-minute capture runs per feed folder."""
    return capture_gaps(inventory(file_rows(spark, raw_dir)))


def overtaken_files(inv: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Late files, each with how many newer files of its source landed before it.

    Files are counted without being paired.  Each gets its source's landing
    rank.  The ranks of two files agree in their leading binary digits up to one
    where the file that landed first has 0 and the other 1.  So for every digit
    that is 1 in a file's rank, one running count over the files with the same
    leading digits, newest capture first, finds the newer files with 0 there.
    """
    source = Window.partitionBy("feed", "folder")
    ranked = inv.filter(F.col("landed_at").isNotNull() & F.col("snapshot_ts").isNotNull()).withColumn(
        "_rank", F.dense_rank().over(source.orderBy("landed_at"))
    )
    digits = ranked.withColumn("_digits", F.length(F.bin(F.max("_rank").over(source)))).withColumn(
        "_digit", F.explode(F.expr("sequence(0, _digits - 1)"))
    ).withColumn("_one", F.expr("shiftright(_rank, _digit) & 1"))
    newer = Window.partitionBy("feed", "folder", "_digit", F.expr("shiftright(_rank, _digit + 1)")).orderBy(
        F.unix_micros("snapshot_ts").desc()
    ).rangeBetween(Window.unboundedPreceding, -1)
    counted = digits.withColumn("_first", F.sum(1 - F.col("_one")).over(newer))
    return counted.filter((F.col("_one") == 1) & (F.col("delay_seconds") > late_after_seconds)).groupBy(
        "feed", "snapshot_file", "snapshot_ts", "landed_at", "delay_seconds"
    ).agg(F.coalesce(F.sum("_first"), F.lit(0)).cast("long").alias("overtaken_by"))


def late_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Files that landed more than an hour after capture, with how many newer files landed first."""
    return overtaken_files(inventory(file_rows(spark, raw_dir)))


def exact_values(df: DataFrame, columns: list[str]) -> list[Column]:
    """The columns in a form whose hash tells nulls apart.

    A hash skips nulls, so each plain column comes with a flag for null, and a
    nested one as JSON with its null fields.
    """
    out = []
    for c in columns:
        if isinstance(df.schema[c].dataType, (ArrayType, StructType, MapType)):
            out.append(F.to_json(F.struct(c), {"ignoreNullFields": "false"}))
        else:
            out += [F.col(c), F.col(c).isNull()]
    return out


def _content_fingerprints(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per file: feed, folder, capture time, row count and an order-free fingerprint of its records.

    The fingerprint sums two independent 64-bit hashes of every record (all
    columns but the file's own name and times, nested values in full), so
    equal multisets of records give equal fingerprints regardless of order.
    """
    ensure_utc(spark)
    parts = []
    for feed in FEEDS:
        raw = read_feed(spark, raw_dir, feed)
        content = [c for c in raw.columns if c not in FILE_COLUMNS]
        values = exact_values(raw, content)
        h1 = F.xxhash64(F.lit(1), *values).cast("decimal(20,0)")
        h2 = F.xxhash64(F.lit(2), *values).cast("decimal(20,0)")
        parts.append(raw.select(F.lit(feed).alias("feed"), "snapshot_file", "snapshot_ts", h1.alias("h1"), h2.alias("h2")))
    rows = reduce(DataFrame.unionByName, parts)
    per_file = rows.groupBy("feed", "snapshot_file").agg(
        F.min("snapshot_ts").alias("snapshot_ts"), F.count("*").alias("records"),
        F.sum("h1").alias("s1"), F.sum("h2").alias("s2"),
    )
    return per_file.withColumn("folder", folder_of())


def resaved_snapshot_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Files that re-save an earlier file of the same source: same records, captured 1-60 s later.

    Files are joined on source, content fingerprint and capture minute (each
    file looks in the one or two minutes its originals can fall in), so even
    thousands of identical copies only meet their neighbours in time, never
    all of each other.
    """
    fp = _content_fingerprints(spark, raw_dir)
    minute = F.lit(60)
    f = fp.select(
        *[F.col(c).alias(f"f_{c}") for c in fp.columns],
        F.explode(F.sequence(
            F.floor((F.unix_seconds("snapshot_ts") - RESAVE_MAX_SECONDS) / minute),
            F.floor((F.unix_seconds("snapshot_ts") - RESAVE_MIN_SECONDS) / minute),
        )).alias("_minute"),
    ).alias("f")
    g = fp.withColumn("_minute", F.floor(F.unix_seconds("snapshot_ts") / minute)).alias("g")
    cond = [
        F.col("f.f_feed") == F.col("g.feed"), F.col("f.f_folder").eqNullSafe(F.col("g.folder")),
        F.col("f.f_records") == F.col("g.records"), F.col("f.f_s1") == F.col("g.s1"), F.col("f.f_s2") == F.col("g.s2"),
        F.col("f._minute") == F.col("g._minute"), F.col("f.f_snapshot_file") != F.col("g.snapshot_file"),
    ]
    gap = F.unix_micros(F.col("f.f_snapshot_ts")) - F.unix_micros(F.col("g.snapshot_ts"))
    pairs = f.join(g, cond).filter((gap >= RESAVE_MIN_SECONDS * 1_000_000) & (gap <= RESAVE_MAX_SECONDS * 1_000_000))
    best = pairs.groupBy(
        F.col("f.f_feed").alias("feed"), F.col("f.f_snapshot_file").alias("snapshot_file"), F.col("f.f_records").alias("records")
    ).agg(
        F.min(F.struct(F.col("g.snapshot_ts").alias("ts"), F.col("g.snapshot_file").alias("file"))).alias("_orig")
    )
    return best.select("feed", "snapshot_file", F.col("_orig.file").alias("original_file"), "records")


def repeated_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per file, records emitted more than once inside that same file (nested values compared in full).

    Rows are compared through two independent 64-bit hashes of all their
    columns (a 128-bit identity, nulls included), so only the file name and
    the hashes are shuffled, never whole nested records.
    """
    ensure_utc(spark)
    parts = []
    for feed in FEEDS:
        raw = read_feed(spark, raw_dir, feed)
        content = exact_values(raw, [c for c in raw.columns if c != "snapshot_file"])
        rows = raw.select(
            "snapshot_file", F.xxhash64(F.lit(1), *content).alias("h1"), F.xxhash64(F.lit(2), *content).alias("h2")
        )
        groups = rows.groupBy("snapshot_file", "h1", "h2").agg(F.count("*").alias("_n"))
        parts.append(
            groups.groupBy("snapshot_file").agg((F.sum("_n") - F.count("*")).alias("extra_records"))
            .select(F.lit(feed).alias("feed"), "snapshot_file", "extra_records")
        )
    return reduce(DataFrame.unionByName, parts).filter(F.col("extra_records") > 0)


def archive_raw(spark: SparkSession, raw_dir: str, archive_root: str) -> DataFrame:
    """Write every raw row, as is, under ``<archive_root>/feed=<feed>/capture_date=<date>``.

    Only the partitions present in the input are replaced (dynamic partition
    overwrite), so rewriting the same input leaves the archive unchanged.
    Returns per (feed, capture_date) the files and records now stored.
    """
    ensure_utc(spark)
    counts = []
    for feed in FEEDS:
        raw = read_feed(spark, raw_dir, feed).withColumn("capture_date", F.to_date("snapshot_ts"))
        path = f"{archive_root.rstrip('/')}/feed={feed}"
        (raw.hint("rebalance", "capture_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("capture_date").parquet(path))
        stored = spark.read.parquet(path)
        counts.append(stored.groupBy("capture_date").agg(
            F.countDistinct("snapshot_file").alias("files"), F.count("*").alias("records")
        ).select(F.lit(feed).alias("feed"), "capture_date", "files", "records"))
    return reduce(DataFrame.unionByName, counts)


def raw_snapshot_archive(spark: SparkSession, raw_dir: str, archive_root: str | None = None) -> DataFrame:
    """Archive raw feed records partitioned by feed and capture date; returns the partition counts."""
    return archive_raw(spark, raw_dir, archive_root or new_work_dir(spark, "archive"))
