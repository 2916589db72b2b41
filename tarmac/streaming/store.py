"""A keyed parquet table kept as numbered versions.

Parquet has no MERGE, and a job must not overwrite the folder it reads. Each write goes to
a new folder ``v=<n>`` (``n`` is the micro-batch id); a version counts once Spark's job
commit has left ``_SUCCESS`` in it, and readers take the highest complete version. A batch
replayed after a crash finds its version complete and skips the write, which makes the
table write idempotent per batch. Suited to lookup-sized tables; a very large target is
better served by a SQL database merge (:mod:`tarmac.sources.jdbc`).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


@contextmanager
def held(df: DataFrame, root: str) -> Iterator[DataFrame]:
    """A DataFrame computed once for several consumers, in files that last as long as the ``with`` block.

    A cached partition is as large as the part of the input it came from, and a task reads it whole.
    Files are read in pieces of bounded size, and only the columns that a consumer uses."""
    spark, path = df.sparkSession, f"{root}/{uuid.uuid4().hex}"
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, p = _fs(spark, path)
        fs.delete(p, True)


class VersionedTable:
    """``keep``: how many of the versions written by this object to keep; older ones that
    it wrote itself are removed after each write (None keeps everything). Versions written
    by other runs are never touched."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._written: list[int] = []

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def complete(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.path(version)}/_SUCCESS")

    def _begun(self) -> list[int]:
        fs, p = _fs(self.spark, self.root)
        names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())

    def versions(self) -> list[int]:
        return [v for v in self._begun() if self.complete(v)]

    def latest(self, before: int | None = None) -> int | None:
        """The last complete version; older ones are not looked at."""
        return next((v for v in reversed(self._begun()) if (before is None or v < before) and self.complete(v)), None)

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        return None if v is None else self.spark.read.parquet(self.path(v))

    def write(self, version: int, df: DataFrame) -> None:
        """Write a version. Only an incomplete version left by an interrupted attempt of
        the same batch is ever replaced; complete versions are never rewritten."""
        if self.complete(version):
            raise FileExistsError(f"version {version} is already complete")
        df.write.mode("overwrite").parquet(self.path(version))
        self._written.append(version)
        if self.keep is not None:
            while len(self._written) > self.keep:
                old = self._written.pop(0)
                fs, p = _fs(self.spark, self.path(old))
                fs.delete(p, True)
