"""Stream jobs over a folder of landed tables: the topic is read as a stream from its
first offset, micro-batch by micro-batch, and the state lives under the session's
checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import utf8_text
from tarmac.session import materialize, run_folder
from tarmac.sources.tables import read_spec, read_table, table_path
from tarmac.sources.topic import ENVELOPE, MESSAGE_ID, attach_batches, one_per_message, stream_path, topic_stream
from tarmac.streaming.ingest import IngestJob


def topic_messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_stream(spark, stream_path(table_path(tables_dir, "topic_messages")))


def ingest_job(spark: SparkSession, tables_dir: str, root: str | None = None,
               policy: str = "reject_row") -> IngestJob:
    return IngestJob(spark, read_spec(spark, tables_dir), root or run_folder(spark, "ingest"),
                     read_table(spark, tables_dir, "airport_lookup"),
                     batch_log=read_table(spark, tables_dir, "batch_offsets"), policy=policy)


def ingest_topic_to_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset, quarantine rejects, upsert each batch's
    last valid record per airport into the lookup table; returns the table afterwards."""
    job = ingest_job(spark, tables_dir)
    job.run(topic_messages_stream(spark, tables_dir))
    return job.table()


def ingest_topic_atomic_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest stream with all-or-nothing batches: a batch holding one over-wide record
    changes nothing and all its records go to the quarantine; each batch's table write
    commits as one version."""
    job = ingest_job(spark, tables_dir, policy="reject_batch")
    job.run(topic_messages_stream(spark, tables_dir))
    return job.table()


def logged_messages(spark: SparkSession, tables_dir: str, batches: str) -> DataFrame:
    """Landed messages of the logged batches that satisfy a condition, with the topic's columns and ``batch_id``."""
    # Stored, so that the few ranges of a single batch are known to be few and no message is shuffled for them.
    log_ = materialize(read_table(spark, tables_dir, "batch_offsets").where(batches))
    landed = attach_batches(read_table(spark, tables_dir, "topic_messages"), log_, how="inner")
    return landed.select(*ENVELOPE.names, "batch_id")


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The lookup table after an ingest that stopped has gone on from its last committed batch.

    The batch log says where that was. The few batches that were in flight may be partly or fully
    written; each is processed again with its logged ranges and under its own number, so that a
    complete table write is kept. ``root`` is the folder of the stopped run. Where it holds no
    changes, as for a new folder, the committed batches are processed first, all at once."""
    job = ingest_job(spark, tables_dir, root)
    log_ = read_table(spark, tables_dir, "batch_offsets")
    last = log_.where("committed_at is not null").agg(F.max("batch_id")).first()[0]
    last = -1 if last is None else last
    if last >= 0 and not job.started():
        job.process_batch(logged_messages(spark, tables_dir, f"batch_id <= {last}"), last)
    in_flight = log_.where(F.col("batch_id") > last).select("batch_id").distinct().orderBy("batch_id")
    for batch in in_flight.collect():
        job.process_batch(logged_messages(spark, tables_dir, f"batch_id = {batch.batch_id}"), batch.batch_id)
    return job.table()


def rebuild_lookup_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole topic from the earliest offset into an empty table written to a new
    folder (the table being read is never overwritten); rejects are quarantined."""
    spec = read_spec(spark, tables_dir)
    empty = spark.createDataFrame([], spec.table_schema())
    job = IngestJob(spark, spec, run_folder(spark, "rebuild"), empty,
                    batch_log=read_table(spark, tables_dir, "batch_offsets"))
    job.run(topic_messages_stream(spark, tables_dir))
    return job.table()


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected records of each micro-batch, kept in per-batch folders by the stream."""
    job = ingest_job(spark, tables_dir)
    job.run(topic_messages_stream(spark, tables_dir))
    return job.quarantine().select("batch_id", "partition", "offset", "payload", "errors")


def refresh_country_gauge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled per-country counts, recounted after every committed batch of the stream."""
    job = ingest_job(spark, tables_dir)
    job.run(topic_messages_stream(spark, tables_dir))
    return job.gauge()


def read_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the topic as a stream from the earliest offset and keep its distinct messages
    with text key and payload and their batch."""
    root = run_folder(spark, "messages")
    log_ = read_table(spark, tables_dir, "batch_offsets")

    def keep(batch: DataFrame, epoch_id: int) -> None:
        (attach_batches(batch, log_)
         .select("topic", "partition", "offset", "batch_id", "timestamp",
                 utf8_text(F.col("key")).alias("key_text"), utf8_text(F.col("value")).alias("value_text"))
         .write.mode("overwrite").parquet(f"{root}/data/epoch={epoch_id}"))

    q = (topic_messages_stream(spark, tables_dir).writeStream.foreachBatch(keep)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    # Copies of a message may have come with different files, so they are removed here.
    return one_per_message(spark.read.parquet(f"{root}/data")).drop("epoch", "topic")


def hourly_message_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct keys per producer hour, from a stream. Each micro-batch adds
    its messages' hours and keys under its own epoch folder (replaced on replay); the
    hourly totals merge all epochs, so a late message counts in its own hour whenever it
    arrives, and copies count once."""
    from tarmac.plans.topic import hour_of
    root = run_folder(spark, "hourly")

    def partials(batch: DataFrame, epoch_id: int) -> None:
        (batch.select(*MESSAGE_ID, hour_of(F.col("timestamp")).alias("hour"), "key")
         .write.mode("overwrite").parquet(f"{root}/partials/epoch={epoch_id}"))

    q = (topic_messages_stream(spark, tables_dir).writeStream.foreachBatch(partials)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    parts = one_per_message(spark.read.parquet(f"{root}/partials"))
    per_key = parts.groupBy("hour", "key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("hour").agg(F.sum("n").cast("bigint").alias("messages"),
                                       F.count("key").alias("keys"))


def stream_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit table the ingest stream writes: per batch it processed, the messages
    landed, distinct, parsed, valid and rejected, and the airports written."""
    job = ingest_job(spark, tables_dir)
    job.run(topic_messages_stream(spark, tables_dir))
    return job.audit().select("batch_id", "landed", "messages", "parsed", "valid", "rejected",
                              "airports_written")


def record_ingest_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the ingest's micro-batches and their table writes took, failed attempts included,
    with the number of messages and writable records behind them."""
    job = ingest_job(spark, tables_dir)
    job.run(topic_messages_stream(spark, tables_dir))
    return job.timed_records()


def sync_lookup_to_sql(spark: SparkSession, tables_dir: str, url: str, table: str = "airports_lookup",
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Run the ingest stream with a SQL database table as a second sink: the table starts
    with the folder's lookup rows and receives one staged, set-based merge per micro-batch
    in one transaction; returns the SQL table read back after the last batch."""
    from tarmac.sources.jdbc import JdbcLookupTable
    spec = read_spec(spark, tables_dir)
    sql = JdbcLookupTable(spark, url, table, spec, properties)
    sql.bootstrap(read_table(spark, tables_dir, "airport_lookup"))
    job = IngestJob(spark, spec, run_folder(spark, "sql_sync"), read_table(spark, tables_dir, "airport_lookup"),
                    batch_log=read_table(spark, tables_dir, "batch_offsets"), sql_table=sql)
    job.run(topic_messages_stream(spark, tables_dir))
    return sql.read()
