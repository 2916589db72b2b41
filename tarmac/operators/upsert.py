"""Keyed writes: last record per key and the upsert into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import cut_to_width
from tarmac.spec import RecordSpec


def latest_per_key(records: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """The last record per key in the given order (order columns must be unique per row).

    ``max(struct(order..., values...))`` is an ordinary aggregate: it is combined map-side
    before the shuffle, so a key holding a third of all rows still sends one partial row
    per map task instead of all its versions to one task."""
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    last = records.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return last.select(*keys, *[F.col("_last")[c].alias(c) for c in order if c not in keys],
                        *[F.col("_last")[c].alias(c) for c in values])


def to_table_rows(records: DataFrame, spec: RecordSpec, *others: str) -> DataFrame:
    """Align valid records to the table: key widened, texts cut to width, columns that
    no record carries set to NULL, in table column order. ``others`` names further columns to keep."""
    out = []
    for r in spec.table_fields:
        t = spec.table_type(r)
        if r.column_name in records.columns:
            c = F.col(r.column_name)
            if r.data_type == "string":
                c = cut_to_width(c, r.max_width)
            out.append(c.cast(t).alias(r.column_name))
        else:
            out.append(F.lit(None).cast(t).alias(r.column_name))
    return records.select(*out, *others)


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Insert new keys, replace matched rows whole, keep the rest.

    One full outer join on the key, for changes that are costly to compute: they are read once.
    Each side is shuffled at most once (the change side is usually already partitioned by the
    key from its aggregation). For stored changes see :func:`replace_rows`."""
    cols = [c for c in target.columns if c != key]
    t = target.alias("_t")
    c = changes.withColumn("_hit", F.lit(True)).alias("_c")
    joined = t.join(c, F.col(f"_t.{key}") == F.col(f"_c.{key}"), "full_outer")
    hit = F.col("_c._hit").isNotNull()
    return joined.select(
        F.when(hit, F.col(f"_c.{key}")).otherwise(F.col(f"_t.{key}")).alias(key),
        *[F.when(hit, F.col(f"_c.`{x}`")).otherwise(F.col(f"_t.`{x}`")).alias(x) for x in cols])


def replace_rows(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The same result as :func:`upsert` for changes that are stored: they are read twice, but
    where they prove small they are broadcast and the target is not shuffled."""
    kept = target.join(changes.select(key), key, "left_anti")
    return kept.select(*target.columns).unionByName(changes.select(*target.columns))
