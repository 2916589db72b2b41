"""The keyed message topic.

Messages carry Kafka's source columns (``key, value, topic, partition, offset, timestamp,
timestampType``). Landed copies of one message share ``(topic, partition, offset)``. The
consumer's batch log (``batch_id, topic, partition, start_offset, end_offset``) says which
micro-batch read each offset; ranges of a partition are contiguous and disjoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MESSAGE_ID = ["topic", "partition", "offset"]
MESSAGE_ORDER = ["batch_id", "partition", "offset"]


def one_per_message(landed: DataFrame) -> DataFrame:
    """Landed rows of any columns without copies of a message. The columns come out as new ones,
    unlike those of ``dropDuplicates``, which ``exceptAll`` on the result cannot resolve."""
    return landed.groupBy(*MESSAGE_ID).agg(*[F.any_value(c).alias(c) for c in landed.columns if c not in MESSAGE_ID])


def message_copies(landed: DataFrame) -> DataFrame:
    """Distinct messages with ``copies``, the number of landed rows of each."""
    return (landed.groupBy(*MESSAGE_ID)
            .agg(F.any_value("key").alias("key"), F.any_value("value").alias("value"),
                 F.any_value("timestamp").alias("timestamp"),
                 F.count(F.lit(1)).alias("copies")))


def stream_path(table_file: str) -> str:
    """A glob naming exactly one landed table file, so the file stream source (which
    watches folders) can read it: its folder becomes the base path."""
    head, _, name = table_file.rstrip("/").rpartition("/")
    return f"{head}/{name[:-1]}[{name[-1]}]" if name else table_file


#: A range is listed under at most so many buckets; longer ones get wider buckets of their own.
MOST_BUCKETS = 1024


def _range_groups(ranges: DataFrame) -> list[tuple[DataFrame, int]]:
    """The ranges in groups of similar length, each with its bucket width: a power of two near
    the group's median length, so that a range spans about two buckets. One scalar query over
    the batch log per group; a log with a single usual size has one group."""
    length, groups = F.col("end_offset") - F.col("start_offset"), []
    while True:
        row = ranges.agg(F.percentile_approx(length, 0.5).alias("median"), F.max(length).alias("longest")).first()
        width = 1 << (max(1, int(row.median or 1)).bit_length() - 1)
        if (row.longest or 0) <= MOST_BUCKETS * width:
            return [*groups, (ranges, width)]
        groups.append((ranges.where(length <= MOST_BUCKETS * width), width))
        ranges = ranges.where(length > MOST_BUCKETS * width)


def attach_batches(messages: DataFrame, batch_log: DataFrame, how: str = "left",
                   keep_bucket: bool = False) -> DataFrame:
    """Add ``batch_id``: the batch whose range ``[start_offset, end_offset)`` holds the
    message's offset in its topic and partition.

    A range join written as an equi-join: offsets are cut into buckets of a width adapted
    to the range sizes, each range is listed under the buckets it touches, and the join on
    (topic, partition, bucket) only compares a message with the few ranges of its bucket.
    A hot partition is split by offset buckets, so no task holds a whole partition.
    """
    ranges = (batch_log.where(F.col("end_offset") > F.col("start_offset"))
              .select("batch_id", "topic", "partition", "start_offset", "end_offset"))
    groups = _range_groups(ranges)
    joined = messages
    for i, (group, width) in reversed(list(enumerate(groups))):
        w = F.lit(width).cast("long")
        spans = group.select(
            F.col("batch_id").alias(f"_b_{i}"), F.col("topic").alias("_b_topic"), F.col("partition").alias("_b_partition"),
            F.col("start_offset"), F.col("end_offset"),
            F.explode(F.sequence(F.floor(F.col("start_offset") / w),
                                 F.floor((F.col("end_offset") - 1) / w))).alias("_b_bucket"))
        m = joined.withColumn("_m_bucket", F.floor(F.col("offset") / w))
        cond = ((m["topic"] == spans["_b_topic"]) & (m["partition"] == spans["_b_partition"])
                & (m["_m_bucket"] == spans["_b_bucket"])
                & (m["offset"] >= spans["start_offset"]) & (m["offset"] < spans["end_offset"]))
        joined = (m.join(spans, cond, how if len(groups) == 1 else "left")
                  .drop("_b_topic", "_b_partition", "_b_bucket", "start_offset", "end_offset"))
    found = [f"_b_{i}" for i in range(len(groups))]
    joined = joined.withColumn("batch_id", F.coalesce(*found)).drop(*found)
    if how == "inner" and len(groups) > 1:
        joined = joined.where("batch_id is not null")
    return joined if keep_bucket else joined.drop("_m_bucket")


def batched_messages(landed: DataFrame, batch_log: DataFrame, how: str = "left") -> DataFrame:
    """Distinct messages with ``copies`` and ``batch_id``, in one payload shuffle.

    The range join runs on the landed rows first; copies of a message share its offset
    bucket, so deduplicating on (topic, partition, bucket, offset) reuses the join's
    partitioning instead of shuffling every payload a second time when the batch log is
    too large to broadcast."""
    j = attach_batches(landed, batch_log, how=how, keep_bucket=True)
    return (j.groupBy("topic", "partition", "_m_bucket", "offset")
            .agg(F.any_value("key").alias("key"), F.any_value("value").alias("value"),
                 F.any_value("timestamp").alias("timestamp"),
                 F.any_value("batch_id").alias("batch_id"),
                 F.count(F.lit(1)).alias("copies"))
            .drop("_m_bucket"))


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic folder (parquet with the Kafka columns) read as a stream."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The live topic from the earliest offset, tolerating offsets lost to retention.
    Needs Spark's Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()
