"""The lookup table after ingesting the topic, computed as one batch plan, and the jobs
that compare or report on it.

Under the row-isolated policy the table after any sequence of batches equals the starting
table with each key's last valid record (in (batch_id, partition, offset) order) applied,
so the whole topic is one aggregation and one keyed join instead of a loop over batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import reports
from tarmac.operators.upsert import latest_per_key, to_table_rows, upsert
from tarmac.plans.feed import TopicFeed
from tarmac.session import materialize
from tarmac.sources.tables import read_table
from tarmac.sources.topic import MESSAGE_ORDER
from tarmac.spec import RecordSpec

REJECT_ROW = "reject_row"
REJECT_BATCH = "reject_batch"


def discarded_batches(checked: DataFrame) -> DataFrame:
    """Batches holding a record that passes the rules but is too wide (one row per batch)."""
    return checked.where(F.col("rules_ok") & ~F.col("widths_ok")).select("batch_id").distinct()


def batch_changes(checked: DataFrame, spec: RecordSpec, policy: str = REJECT_ROW,
                  order: Sequence[str] = MESSAGE_ORDER) -> DataFrame:
    """What some records may change in the table: the last writable record per key with its
    place in the ``order``, by default that of messages. Copies of a message do no harm. Under ``reject_batch`` there is a
    row per batch and key, and ``too_wide`` marks those that discard their batch."""
    # Widen the key before grouping so the aggregate's partitioning is the join's.
    records = checked.where("rules_ok").withColumn(spec.key, F.col(spec.key).cast(spec.table_type(spec.rule(spec.key))))
    values = [c for c in spec.typed_columns if c != spec.key]
    if policy == REJECT_ROW:
        return latest_per_key(records.where("widths_ok"), [spec.key], order, values)
    if policy != REJECT_BATCH:
        raise ValueError(f"unknown policy {policy!r}")
    return latest_per_key(records.withColumn("too_wide", ~F.col("widths_ok")), ["batch_id", spec.key],
                          ["too_wide", "partition", "offset"], values)


def merged_changes(changes: DataFrame, spec: RecordSpec, policy: str = REJECT_ROW,
                   order: Sequence[str] = MESSAGE_ORDER) -> DataFrame:
    """The last record per key of several sets of changes, whatever order they were made in."""
    if policy == REJECT_BATCH:
        changes = changes.join(changes.where("too_wide").select("batch_id").distinct(), "batch_id", "left_anti")
    return latest_per_key(changes, [spec.key], order, [c for c in spec.typed_columns if c != spec.key])


def table_changes(checked: DataFrame, spec: RecordSpec, policy: str = REJECT_ROW) -> DataFrame:
    """Per key, the last writable record in message order, aligned to the table."""
    changes = batch_changes(checked, spec, policy)
    if policy == REJECT_BATCH:  # read twice, but decoded once
        changes = merged_changes(materialize(changes), spec, policy)
    return to_table_rows(changes, spec)


def ingested_table(spark: SparkSession, tables_dir: str, policy: str = REJECT_ROW,
                   start_empty: bool = False) -> DataFrame:
    feed = TopicFeed(spark, tables_dir)
    changes = table_changes(feed.arrivals, feed.spec, policy)
    if start_empty:
        return changes
    start = read_table(spark, tables_dir, "airport_lookup").select(*feed.spec.table_columns)
    return upsert(start, changes, feed.spec.key)


def ingest_topic_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup table after upserting the last valid record of every airport in the topic."""
    return ingested_table(spark, tables_dir)


def ingest_topic_atomic_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup table when any over-wide record discards its whole batch."""
    return ingested_table(spark, tables_dir, REJECT_BATCH)


def rebuild_lookup_from_topic_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table rebuilt from an empty start by replaying the whole topic."""
    return ingested_table(spark, tables_dir, start_empty=True)


def top_countries_after_ingest(spark: SparkSession, tables_dir: str, top_n: int = 20) -> DataFrame:
    """The 20 countries with the most airports once the whole topic is upserted."""
    table = ingested_table(spark, tables_dir).select("country")
    return reports.top_counts(reports.count_by(table, "country"), "country", top_n)


def country_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports whose country the ingest changed, counted per (old, new) country pair."""
    feed = TopicFeed(spark, tables_dir)
    key = feed.spec.key
    before = read_table(spark, tables_dir, "airport_lookup").select(key, F.col("country").alias("old_country"))
    changes = table_changes(feed.arrivals, feed.spec).select(key, F.col("country").alias("new_country"))
    moved = before.join(changes, key).where(~F.col("old_country").eqNullSafe(F.col("new_country")))
    return moved.groupBy("old_country", "new_country").agg(F.count(F.lit(1)).alias("moves"))


def _same(a, b, numeric_nan: bool) -> F.Column:
    eq = a.eqNullSafe(b)
    if numeric_nan:
        eq = eq | (F.isnan(a) & F.isnan(b))
    return eq


def lookup_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport of the ingested table classed as inserted, updated or unchanged."""
    feed = TopicFeed(spark, tables_dir)
    spec = feed.spec
    key = spec.key
    before = read_table(spark, tables_dir, "airport_lookup").select(*spec.table_columns)
    changes = table_changes(feed.arrivals, feed.spec)
    # Only keys with a new record can change; the others are unchanged by definition.
    b = before.alias("b")
    c = changes.alias("c")
    j = b.join(c, F.col(f"b.{key}") == F.col(f"c.{key}"), "full_outer")
    same = F.lit(True)
    for r in spec.table_fields:
        if r.column_name == key:
            continue
        same = same & _same(F.col(f"b.{r.column_name}"), F.col(f"c.{r.column_name}"),
                            r.data_type == "float")
    change = (F.when(F.col(f"c.{key}").isNull(), F.lit("unchanged"))
              .when(F.col(f"b.{key}").isNull(), F.lit("inserted"))
              .when(same, F.lit("unchanged")).otherwise(F.lit("updated")))
    return j.select(F.coalesce(F.col(f"c.{key}"), F.col(f"b.{key}")).alias(key), change.alias("change"))


def lookup_keys_without_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup-table airports that no writable record in the topic names."""
    feed = TopicFeed(spark, tables_dir)
    key = feed.spec.key
    named = feed.arrivals.where("rules_ok and widths_ok").select(F.col(key).cast("bigint").alias(key)).distinct()  # one row per key and task, however hot the key
    return read_table(spark, tables_dir, "airport_lookup").select(key).join(named, key, "left_anti")


def refresh_country_gauge_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gauge labels of the table as the ingest leaves it."""
    return reports.gauge_counts(ingested_table(spark, tables_dir).select("country"), "country")
