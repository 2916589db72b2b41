"""Record-level jobs over the landed topic: typing, validation, rejects and key statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.text import cut_to_width
from tarmac.operators import records as R
from tarmac.operators.upsert import latest_per_key
from tarmac.plans.feed import TopicFeed
from tarmac.sources.topic import MESSAGE_ID, MESSAGE_ORDER, one_per_message

_POSITION = ["partition", "offset", "batch_id"]


def typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message decoded against the wire schema and typed into the record
    columns, valid or not, with its partition, offset and micro-batch."""
    feed = TopicFeed(spark, tables_dir)
    return feed.typed.select(*_POSITION, *feed.spec.typed_columns)


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records that pass the record rules (no typed column NULL, no empty name).
    Widths are a table constraint and are checked separately."""
    feed = TopicFeed(spark, tables_dir)
    return (feed.typed.where(R.rules_ok(feed.spec))
            .select(*_POSITION, *feed.spec.typed_columns))


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message rejected by the rules or a width, with all its (field, rule) failures."""
    feed = TopicFeed(spark, tables_dir)
    rejects = R.reject_rows(feed.arrivals, feed.spec).select(*MESSAGE_ID, F.col("value_text").alias("payload"), "errors")
    return one_per_message(rejects).drop("topic")   # copies of a message fail alike


def reject_reasons_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rejected messages fail each (field, rule)."""
    rejects = reject_report(spark, tables_dir)
    return (rejects.select(F.explode("errors").alias("e"))
            .groupBy(F.col("e.field").alias("field"), F.col("e.rule").alias("rule"))
            .agg(F.count(F.lit(1)).alias("messages")))


def width_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that pass the rules but hold a text longer than its declared width."""
    feed = TopicFeed(spark, tables_dir)
    spec = feed.spec
    items = []
    for r in spec.typed:
        if r.max_width is None or r.data_type != "string":
            continue
        c = F.col(r.column_name)
        items.append(F.when(F.length(F.rtrim(c)) > F.lit(r.max_width),
                            F.struct(F.lit(r.column_name).alias("field"),
                                     F.lit(r.max_width).alias("width"),
                                     F.length(c).alias("length"))))
    wide = (feed.arrivals.where("rules_ok and not widths_ok")
            .select(*MESSAGE_ID, F.array_compact(F.array(*items)).alias("found")))
    return (one_per_message(wide).select("partition", "offset", F.explode("found").alias("v"))
            .select("partition", "offset", "v.field", "v.width", "v.length"))


def cast_failures_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric wire field: messages whose text is present but does not convert, and the
    number of distinct such texts. Fields without failures are listed with zeros."""
    feed = TopicFeed(spark, tables_dir)
    numeric = feed.spec.numeric
    failures = F.array_compact(F.array(*[
        F.when(F.col(R.wire_col(r.column_name)).isNotNull() & F.col(r.column_name).isNull(),
               F.struct(F.lit(r.column_name).alias("field"),
                        F.col(R.wire_col(r.column_name)).alias("text")))
        for r in numeric]))
    failed = feed.arrivals.select(*MESSAGE_ID, failures.alias("found")).where(F.size("found") > 0)
    per_text = (one_per_message(failed).select(F.explode("found").alias("f"))
                .groupBy(F.col("f.field").alias("field"), F.col("f.text").alias("text"))
                .agg(F.count(F.lit(1)).alias("n")))
    per_field = per_text.groupBy("field").agg(F.sum("n").alias("failed"),
                                              F.count(F.lit(1)).alias("distinct_texts"))
    fields = spark.createDataFrame([(r.column_name,) for r in numeric], "field string")
    return (fields.join(per_field, "field", "left")
            .select("field", F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
                    F.coalesce("distinct_texts", F.lit(0)).cast("bigint").alias("distinct_texts")))


def latest_per_batch_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each micro-batch, the last valid record per airport id: the row that batch's
    upsert writes, with its partition and offset."""
    feed = TopicFeed(spark, tables_dir)
    key = feed.spec.key
    valid = feed.arrivals.where("rules_ok and widths_ok")
    last = latest_per_key(valid, ["batch_id", key], ["partition", "offset"], [])
    return last.select("batch_id", key, "partition", "offset")


def coordinate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records whose coordinates are not a point on Earth (NaN, infinite or out of range)."""
    feed = TopicFeed(spark, tables_dir)

    def off(c, bound):
        x = F.col(c)
        return F.isnan(x) | (x < -bound) | (x > bound)   # infinities are out of range too

    outside = (feed.arrivals.where("rules_ok").where(off("latitude", 90.0) | off("longitude", 180.0))
               .select(*MESSAGE_ID, feed.spec.key, "latitude", "longitude"))
    return one_per_message(outside).drop("topic")


def _identified(feed: TopicFeed) -> DataFrame:
    key = feed.spec.key
    return feed.checked.where(F.col(key).isNotNull())


def key_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport id: messages naming it and how many of them are writable records."""
    feed = TopicFeed(spark, tables_dir)
    key = feed.spec.key
    return (_identified(feed).groupBy(key)
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("rules_ok") & F.col("widths_ok")).alias("valid")))


def hot_keys(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` airport ids with the most messages (ties by id), ranked."""
    counts = key_version_counts(spark, tables_dir)
    key = counts.columns[0]
    top = counts.orderBy(F.desc("messages"), F.asc(key)).limit(n)
    w = Window.orderBy(F.desc("messages"), F.asc(key))   # over at most n rows
    return top.select(F.row_number().over(w).alias("rank"), key, "messages")


def key_text_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport ids written in more than one text form on the wire (``8`` and ``08``)."""
    feed = TopicFeed(spark, tables_dir)
    key = feed.spec.key
    per_text = (_identified(feed).groupBy(key, F.col(R.wire_col(key)).alias("text"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_text.groupBy(key).agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("messages"))
            .where(F.col("texts") >= 2))


def key_partition_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport ids whose writable records sit in two or more topic partitions, where the
    order between their versions depends on the batch they arrive in."""
    feed = TopicFeed(spark, tables_dir)
    key = feed.spec.key
    pairs = feed.arrivals.where("rules_ok and widths_ok").select(key, "partition").distinct()
    return (pairs.groupBy(key).agg(F.count(F.lit(1)).alias("partitions"))
            .where(F.col("partitions") >= 2))


def key_value_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose key differs from the key the producer derives from the payload's id
    text (``None`` for JSON null, ``unknown`` when absent), or whose key is NULL."""
    feed = TopicFeed(spark, tables_dir)
    key = feed.spec.key
    id_wire = feed.spec.rule(key).wire_name
    id_text = F.col(R.wire_col(key))
    present = F.array_contains(F.json_object_keys("value_text"), id_wire)
    expected = F.when(~present, F.lit("unknown")).when(id_text.isNull(), F.lit("None")).otherwise(id_text)
    key_text = F.make_valid_utf8(F.col("key").cast("string"))
    return (feed.typed.where("parsed")
            .where(F.col("key").isNull() | (key_text != expected))
            .select("partition", "offset", key_text.alias("key_text"), id_text.alias("id_text")))


def stale_lookup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports whose table row comes from an older record than the newest in the topic, as the order
    of arrival decides which one the ingest keeps. Per airport: the producer times of the written and
    of the newest record and the columns in which they differ."""
    feed = TopicFeed(spark, tables_dir)
    key, columns = feed.spec.key, [r.column_name for r in feed.spec.typed]
    values = [cut_to_width(F.col(r.column_name), r.max_width).alias(r.column_name) if r.data_type == "string" else F.col(r.column_name)
              for r in feed.spec.typed]
    records = feed.arrivals.where("rules_ok and widths_ok").select(*MESSAGE_ORDER, "timestamp", *values)
    record = F.struct("timestamp", *[c for c in columns if c != key])
    ends = records.groupBy(key).agg(F.max(F.struct(*MESSAGE_ORDER, record.alias("record"))).alias("written"),
                                    F.max(F.struct("timestamp", *MESSAGE_ORDER, record.alias("record"))).alias("newest"))
    written, newest = F.col("written.record"), F.col("newest.record")
    differing = F.array_compact(F.array(*[F.when(written[c] != newest[c], F.lit(c)) for c in columns if c != key]))
    return (ends.select(key, written["timestamp"].alias("written_at"), newest["timestamp"].alias("newest_at"), differing.alias("differing"))
            .where("newest_at > written_at and size(differing) > 0"))
