"""A state table kept as numbered versions, one per micro-batch.

Micro-batch ``e`` reads the newest version older than ``e`` and writes
version ``e`` into a fresh attempt folder ``v=<e>/a=<id>``; nothing is ever
overwritten or deleted.  A replayed micro-batch writes another attempt from
the same input, and readers take the first completed attempt (one with a
``_SUCCESS`` marker) of the newest version.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
ATTEMPT_PREFIX = "a="


def completed_attempts(root: str, prefix: str, before: int | None = None) -> Iterator[str]:
    """Paths of the first completed attempt of each folder ``<root>/<prefix><n>/a=<id>``, the greatest n first.

    Only numbers below ``before`` count.  A folder is looked into when its
    turn comes, so that taking the newest alone costs the same however many there are.
    """
    from pyarrow import fs as pafs

    filesystem, base = pafs.FileSystem.from_uri(root.rstrip("/"))
    scheme = root.split("://", 1)[0] + "://" if "://" in root else ""
    folders = {
        int(info.base_name[len(prefix):]): info.path
        for info in filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
        if info.type == pafs.FileType.Directory and info.base_name.startswith(prefix)
    }
    for number in sorted(folders, reverse=True):
        if before is not None and number >= before:
            continue
        attempts = sorted(
            a.path for a in filesystem.get_file_info(pafs.FileSelector(folders[number]))
            if a.type == pafs.FileType.Directory and a.base_name.startswith(ATTEMPT_PREFIX)
            and filesystem.get_file_info(f"{a.path}/_SUCCESS").type == pafs.FileType.File
        )
        if attempts:
            yield attempts[0] if attempts[0].startswith(scheme) else scheme + attempts[0]


def new_attempt(root: str, prefix: str, number: int) -> str:
    return f"{root.rstrip('/')}/{prefix}{number:012d}/{ATTEMPT_PREFIX}{uuid.uuid4().hex}"


class VersionedTable:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def read_before(self, spark: SparkSession, version: int | None) -> DataFrame | None:
        newest = next(completed_attempts(self.root, VERSION_PREFIX, version), None)
        return None if newest is None else spark.read.parquet(newest)

    def read_latest(self, spark: SparkSession) -> DataFrame | None:
        return self.read_before(spark, None)

    def write(self, df: DataFrame, version: int) -> None:
        df.write.parquet(new_attempt(self.root, VERSION_PREFIX, version))
