"""Replace a stored table as a whole without a moment in which it could be lost.

The new contents are written beside the table first.  Only when they are
complete does the old folder move to ``_replaced`` beside it and the new one take
its place.  A run that stops between these two moves leaves the table's path
empty; every later read of the table then puts the new contents in place before
it goes on.  Old contents stay under ``_replaced`` until an operator removes them.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

#: Start of the name of new contents; hidden from Spark's readers by the leading underscore.
STAGED = "_next-"


class _Folders:
    """Folder operations of the file system that Spark uses for a path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        return sorted(s.getPath().toString() for s in self._fs.globStatus(self._path(pattern)) or [])

    def move(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


def _split(path: str) -> tuple[str, str]:
    folder, name = path.rstrip("/").rsplit("/", 1)
    return folder, name


def finish_replacement(spark: SparkSession, path: str) -> bool:
    """Put a complete replacement in place if the table's path is empty because a run stopped; returns whether it did."""
    folder, name = _split(path)
    folders = _Folders(spark, path)
    if folders.exists(path):
        return False
    # Only a table that was moved away has a folder of the same number there.
    for moved in reversed(folders.matching(f"{folder}/_replaced/{name}-*")):
        staged = f"{folder}/{STAGED}{name}-{moved.rsplit('-', 1)[1]}"
        if folders.exists(f"{staged}/_SUCCESS"):
            folders.move(staged, path)
            log.warning("%s: finished the replacement that an earlier run began", path)
            return True
    return False


def stage_table(df: DataFrame, path: str, deal: bool = True) -> str:
    """Write the new contents of the table at ``path`` beside it; returns their path.

    ``deal`` shuffles the rows into files of the session's advised size.  Rows that come
    straight from a shuffle, whose partitions have such sizes already, can do without it.
    """
    folder, name = _split(path)
    staged = f"{folder}/{STAGED}{name}-{uuid.uuid4().hex}"
    (df.hint("rebalance") if deal else df).write.option("compression", "snappy").parquet(staged)
    return staged


def put_in_place(spark: SparkSession, staged: str, path: str) -> None:
    """Move the stored table away and the staged contents to its path."""
    folder, name = _split(path)
    folders = _Folders(spark, path)
    if folders.exists(path):
        folders.move(path, f"{folder}/_replaced/{name}-{staged.rsplit('-', 1)[1]}")
    folders.move(staged, path)
    spark.catalog.refreshByPath(path)


def discard_staged(spark: SparkSession, staged: str) -> None:
    """Remove contents that this run staged and that aren't needed after all."""
    _Folders(spark, staged).remove(staged)
