"""Jobs over the landed topic as messages: copies, compaction, redeliveries, lateness,
batch coverage and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import utf8_text
from tarmac.operators.ordering import prior_max
from tarmac.operators.upsert import latest_per_key
from tarmac.plans.feed import TopicFeed
from tarmac.session import run_folder
from tarmac.sources.topic import MESSAGE_ID

MICROS = 1_000_000


def seconds_between(later, earlier):
    """Difference of two timestamps in seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))


def hour_of(ts):
    """The timestamp truncated to its hour in UTC, whatever the session time zone."""
    hour = F.lit(3600 * MICROS)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def read_topic_messages_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages with text key and payload and the micro-batch that read them."""
    m = TopicFeed(spark, tables_dir).messages
    return m.select("partition", "offset", "batch_id", "timestamp",
                    utf8_text(F.col("key")).alias("key_text"),
                    utf8_text(F.col("value")).alias("value_text"))


def compact_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted topic: per (partition, key) the message with the highest offset,
    keys whose latest message is a tombstone removed."""
    m = TopicFeed(spark, tables_dir).unique_messages.where(F.col("key").isNotNull())
    last = latest_per_key(m, ["partition", "key"], ["offset"], ["value"])
    return last.where(F.col("value").isNotNull()).select("partition", "key", "offset", "value")


def dedupe_landed_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the distinct messages for downstream jobs and report the copies per partition."""
    feed = TopicFeed(spark, tables_dir)
    target = out_dir or run_folder(spark, "distinct_messages")
    (feed.unique_messages.select("key", "value", *MESSAGE_ID, "timestamp", "copies")
     .write.mode("errorifexists").parquet(target))
    written = spark.read.parquet(target)
    return (written.groupBy("topic", "partition")
            .agg(F.sum("copies").alias("landed"), F.count(F.lit(1)).alias("messages"))
            .withColumn("copies", F.col("landed") - F.col("messages")))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same key and payload delivered at several offsets of one partition."""
    m = TopicFeed(spark, tables_dir).unique_messages
    return (m.groupBy("partition", "key", "value")
            .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("deliveries"))
            .where(F.col("deliveries") >= 2)
            .select("partition", "first_offset", "deliveries", "key"))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped earlier than a message at a lower offset of the same partition."""
    m = TopicFeed(spark, tables_dir).unique_messages.select("topic", "partition", "offset", "timestamp")
    m = prior_max(m, ["topic", "partition"], "offset", "timestamp", "prior")
    return (m.where(F.col("timestamp") < F.col("prior"))
            .select("partition", "offset", seconds_between(F.col("prior"), F.col("timestamp"))
                    .alias("lateness_seconds")))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets a batch covered without a landed message, per batch and partition."""
    feed = TopicFeed(spark, tables_dir)
    landed = (feed.messages.where(F.col("batch_id").isNotNull())
              .groupBy("batch_id", "topic", "partition").agg(F.count(F.lit(1)).alias("n")))
    log = feed.batch_log.select("batch_id", "topic", "partition", "start_offset", "end_offset").distinct()
    j = log.join(landed, ["batch_id", "topic", "partition"], "left")
    missing = (F.col("end_offset") - F.col("start_offset")) - F.coalesce(F.col("n"), F.lit(0))
    return j.select("batch_id", "partition", missing.alias("missing")).where(F.col("missing") > 0)


def batch_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed batch with messages: its newest producer time and the commit lag."""
    feed = TopicFeed(spark, tables_dir)
    newest = (feed.messages.where(F.col("batch_id").isNotNull())
              .groupBy("batch_id").agg(F.max("timestamp").alias("newest")))
    committed = (feed.batch_log.groupBy("batch_id").agg(F.max("committed_at").alias("committed_at"))
                 .where(F.col("committed_at").isNotNull()))
    return (committed.join(newest, "batch_id")
            .select("batch_id", "newest", seconds_between(F.col("committed_at"), F.col("newest"))
                    .alias("lag_seconds")))


def hourly_message_volume_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct keys per producer hour."""
    m = TopicFeed(spark, tables_dir).unique_messages
    per_key = m.groupBy(hour_of(F.col("timestamp")).alias("hour"), "key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("hour").agg(F.sum("n").alias("messages"), F.count("key").alias("keys"))


def field_null_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wire field: payload objects where it is absent, JSON null, '' or the text \\N.

    One global aggregate of four conditional counts per field (one partial row per task,
    no per-field row explosion), unpivoted into one row per field afterwards."""
    feed = TopicFeed(spark, tables_dir)
    wire = feed.spec.wire_names
    from tarmac.functions.json import wire_struct
    text = utf8_text(F.col("value"))
    m = (feed.unique_messages.select(text.alias("t"))
         .select(F.json_object_keys("t").alias("keys"), F.from_json("t", wire_struct(feed.spec)).alias("j"))
         .where(F.col("keys").isNotNull()))
    aggs = []
    for i, n in enumerate(wire):
        present = F.array_contains("keys", n)
        v = F.col("j").getField(n)
        aggs += [F.count_if(~present).alias(f"a{i}"), F.count_if(present & v.isNull()).alias(f"n{i}"),
                 F.count_if(v == F.lit("")).alias(f"e{i}"), F.count_if(v == F.lit("\\N")).alias(f"b{i}")]
    totals = m.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("wire_name"), F.col(f"a{i}").alias("absent"),
                              F.col(f"n{i}").alias("json_null"), F.col(f"e{i}").alias("empty"),
                              F.col(f"b{i}").alias("backslash_n")) for i, n in enumerate(wire)])
    return totals.select(F.inline(rows))


def unknown_json_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload keys the wire schema does not declare, per number of messages."""
    feed = TopicFeed(spark, tables_dir)
    known = F.array(*[F.lit(n) for n in feed.spec.wire_names])
    keys = F.json_object_keys(utf8_text(F.col("value")))
    return (feed.unique_messages.select(F.explode(F.array_except(F.array_distinct(keys), known)).alias("json_key"))
            .groupBy("json_key").agg(F.count(F.lit(1)).alias("messages")))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, an estimate of distinct message keys (an HLL sketch, merged map-side)
    and the exact number of keyed messages."""
    from tarmac.plans.sketches import distinct_estimate
    m = TopicFeed(spark, tables_dir).unique_messages.where(F.col("key").isNotNull())
    return m.groupBy("partition").agg(distinct_estimate("key").alias("keys"),
                                      F.count(F.lit(1)).alias("messages"))


# SQL statements of the results (DuckDB dialect, tables as views under their names).
DEDUPE_LANDED_SQL = """
SELECT topic, partition, count(*) AS landed, count(DISTINCT "offset") AS messages,
       count(*) - count(DISTINCT "offset") AS copies
FROM topic_messages GROUP BY topic, partition
"""

REDELIVERED_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_messages)
SELECT partition, min("offset") AS first_offset, count(*) AS deliveries, key
FROM m GROUP BY partition, key, value HAVING count(*) >= 2
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_messages),
     p AS (SELECT partition, "offset", timestamp,
                  max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
           FROM m)
SELECT partition, "offset", (epoch_us(prior) - epoch_us(timestamp)) / 1e6 AS lateness_seconds
FROM p WHERE timestamp < prior
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM topic_messages)
SELECT b.batch_id, b.partition,
       (b.end_offset - b.start_offset) - count(o."offset") AS missing
FROM (SELECT DISTINCT batch_id, topic, partition, start_offset, end_offset FROM batch_offsets) b
LEFT JOIN o ON o.topic = b.topic AND o.partition = b.partition
           AND o."offset" >= b.start_offset AND o."offset" < b.end_offset
GROUP BY b.batch_id, b.partition, b.start_offset, b.end_offset
HAVING (b.end_offset - b.start_offset) - count(o."offset") > 0
"""

COMPACT_TOPIC_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_messages WHERE key IS NOT NULL),
     l AS (SELECT *, row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) AS rn FROM m)
SELECT partition, key, "offset", value FROM l WHERE rn = 1 AND value IS NOT NULL
"""

BATCH_FRESHNESS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_messages),
     b AS (SELECT DISTINCT batch_id, topic, partition, start_offset, end_offset FROM batch_offsets),
     c AS (SELECT batch_id, max(committed_at) AS committed_at FROM batch_offsets GROUP BY batch_id),
     n AS (SELECT b.batch_id, max(m.timestamp) AS newest FROM m JOIN b
           ON m.topic = b.topic AND m.partition = b.partition
          AND m."offset" >= b.start_offset AND m."offset" < b.end_offset GROUP BY b.batch_id)
SELECT n.batch_id, n.newest, (epoch_us(c.committed_at) - epoch_us(n.newest)) / 1e6 AS lag_seconds
FROM n JOIN c USING (batch_id) WHERE c.committed_at IS NOT NULL
"""

HOURLY_VOLUME_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_messages)
SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS hour, count(*) AS messages,
       count(DISTINCT key) AS keys
FROM m GROUP BY 1
"""
