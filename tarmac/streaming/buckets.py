"""A keyed table laid out by key, of which a write replaces only the parts it touches.

Rows lie in buckets by a hash of their key. A write puts the new contents of some buckets in a folder of
its own and then lists, as its last step, which write every bucket is to be read from. A reader
follows one such list, so it sees a write in full or not at all, and a write that was
interrupted left nothing behind that anyone reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.streaming.store import VersionedTable

_LIST = "bucket int, version long, buckets int, columns string"


class BucketedTable:
    """``bucket_rows`` is how many rows a bucket holds about when the table is first written;
    the number of buckets stays as it was then."""

    def __init__(self, spark: SparkSession, root: str, key: str, bucket_rows: int = 1_000_000, least_buckets: int = 16) -> None:
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.bucket_rows, self.least_buckets = bucket_rows, least_buckets
        self.lists = VersionedTable(spark, f"{self.root}/lists")

    def latest(self, before: int | None = None) -> int | None:
        return self.lists.latest(before)

    def complete(self, version: int) -> bool:
        return self.lists.complete(version)

    def _list(self, version: int) -> list:
        """One row per bucket that has rows, and one without a bucket."""
        return self.spark.read.schema(_LIST).parquet(self.lists.path(version)).collect()

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _read(self, places: dict[int, int], schema: str) -> DataFrame:
        """Some buckets, each from the write that it was last written by."""
        if not places:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/data/v={v}/bucket={b}" for b, v in sorted(places.items())]
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, version: int) -> DataFrame:
        listed = self._list(version)
        return self._read({r.bucket: r.version for r in listed if r.bucket is not None}, listed[0].columns)

    def start(self, version: int, rows: DataFrame, size: int) -> None:
        """Lay out a whole table of about ``size`` rows."""
        buckets = max(self.least_buckets, -(-size // self.bucket_rows))
        self._write(version, rows, {}, buckets, None)

    def update(self, version: int, changes: DataFrame, merge) -> None:
        """Replace the buckets that the keys of ``changes`` fall into by ``merge(old rows, changes)``."""
        listed = self._list(self.latest(before=version))
        buckets, schema = listed[0].buckets, listed[0].columns
        places = {r.bucket: r.version for r in listed if r.bucket is not None}
        touched = {r[0] for r in changes.select(self._bucket(buckets)).distinct().collect()}
        old = self._read({b: v for b, v in places.items() if b in touched}, schema)
        kept = {b: v for b, v in places.items() if b not in touched}
        self._write(version, merge(old, changes).select(*old.columns), kept, buckets, schema)

    def _write(self, version: int, rows: DataFrame, kept: dict[int, int], buckets: int, schema: str | None) -> None:
        schema = schema or ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        data = f"{self.root}/data/v={version}"
        (rows.withColumn("bucket", self._bucket(buckets)).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(data))
        written = self.spark.read.schema(f"{schema}, bucket int").parquet(data).select("bucket").distinct().collect()
        listed = [(None, None, buckets, schema), *((b, v, buckets, schema) for b, v in (kept | {r.bucket: version for r in written}).items())]
        self.lists.write(version, self.spark.createDataFrame(listed, _LIST).coalesce(1))

    def difference(self, older: int, newer: int) -> tuple[DataFrame, DataFrame]:
        """The rows of all buckets that differ between two versions, as they were and as they are."""
        before, after = self._list(older), self._list(newer)
        was, now = ({r.bucket: r.version for r in listed if r.bucket is not None} for listed in (before, after))
        apart = {b for b in was.keys() | now.keys() if was.get(b) != now.get(b)}
        return tuple(self._read({b: v for b, v in places.items() if b in apart}, after[0].columns) for places in (was, now))
