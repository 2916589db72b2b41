"""Jobs over the timer readings of micro-batches (batch time and upsert time)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.feed import TopicFeed
from tarmac.sources.tables import read_table
from tarmac.spec import RecordSpec

# Default histogram buckets of the metrics client (seconds), then +Inf.
DEFAULT_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                   float("inf"))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct timer readings: a reading logged twice counts once."""
    return read_table(spark, tables_dir, "batch_timings").distinct()


def duration_histogram(spark: SparkSession, tables_dir: str,
                       buckets: tuple[float, ...] = DEFAULT_BUCKETS) -> DataFrame:
    """Cumulative histogram per metric with sum and count, failures included."""
    r = readings(spark, tables_dir).where(F.col("seconds").isNotNull())
    per_metric = r.groupBy("metric").agg(
        F.sum("seconds").alias("sum_seconds"), F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("seconds") <= F.lit(le)).alias(f"le_{i}") for i, le in enumerate(buckets)])
    rows = F.array(*[F.struct(F.lit(le).cast("double").alias("le"), F.col(f"le_{i}").alias("count"))
                     for i, le in enumerate(buckets)])
    return (per_metric.select("metric", "sum_seconds", "total", F.inline(rows))
            .select("metric", "le", "count", "sum_seconds", "total"))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile per metric from a mergeable quantile summary."""
    r = readings(spark, tables_dir).where(F.col("seconds").isNotNull())
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("metric").agg(q.alias("q"))
            .select("metric", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def batch_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches that failed or were replayed: attempts, failed attempts, last outcome."""
    r = readings(spark, tables_dir)
    err = F.col("outcome") == F.lit("error")
    agg = r.groupBy("batch_id").agg(
        F.count_distinct("attempt").alias("attempts"),
        F.count_distinct(F.when(err, F.col("attempt"))).alias("failed_attempts"),
        F.max("attempt").alias("_top"),
        F.max_by("outcome", F.struct("attempt", err.alias("_e"))).alias("last_outcome"),
        F.max(err.cast("int")).alias("_any_error"))
    return (agg.where((F.col("_top") > 1) | (F.col("_any_error") == 1))
            .select("batch_id", "attempts", "failed_attempts", "last_outcome"))


STAGES = ["landed", "messages", "parsed", "valid", "rejected", "airports_written"]


def count_stages(messages: DataFrame) -> DataFrame:
    """Per batch: landed rows, distinct messages, parsed, valid and rejected ones and airports
    written, from one row per message with ``copies``, ``parsed`` and ``written``, the key that
    a writable record names."""
    per_key = messages.groupBy("batch_id", "written").agg(
        F.sum("copies").alias("landed"), F.count(F.lit(1)).alias("messages"),
        F.count_if("parsed").alias("parsed"), F.count("written").alias("valid"))
    per_batch = per_key.groupBy("batch_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in STAGES[:4]], F.count("written").alias("airports_written"))
    return per_batch.withColumn("rejected", F.col("messages") - F.col("valid")).select("batch_id", *STAGES)


def written_key(spec: RecordSpec) -> Column:
    """The key of a checked record that an upsert may write, else NULL."""
    return F.when(F.col("rules_ok") & F.col("widths_ok"), F.col(spec.key))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts of every stage per batch of the batch log; batches that read nothing count zeros."""
    feed = TopicFeed(spark, tables_dir)
    messages = feed.checked.where(F.col("batch_id").isNotNull())
    counts = count_stages(messages.select("batch_id", "copies", "parsed", written_key(feed.spec).alias("written")))
    return (feed.batch_log.select("batch_id").distinct().join(counts, "batch_id", "left")
            .select("batch_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in STAGES]))


def stage_counts_audit(spark: SparkSession, tables_dir: str, audit_dir: str | None = None) -> DataFrame:
    """Stage counts written to an audit table (one row per batch), then read back."""
    from tarmac.session import run_folder
    target = audit_dir or run_folder(spark, "stage_audit")
    stage_counts(spark, tables_dir).write.mode("errorifexists").parquet(target)
    audit = spark.read.parquet(target)
    return audit.select("batch_id", "landed", "messages", "parsed", "valid", "rejected", "airports_written")


def batches_without_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches that hold no writable record, so their upsert leaves the table untouched."""
    s = stage_counts(spark, tables_dir)
    return s.where(F.col("valid") == 0).select("batch_id", "messages")


def upsert_cost_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful upsert time of each batch against the number of rows it wrote."""
    r = (readings(spark, tables_dir)
         .where((F.col("metric") == "upsert_seconds") & (F.col("outcome") == "ok")))
    top = r.groupBy("batch_id").agg(F.max_by("seconds", "attempt").alias("seconds"))
    written = stage_counts(spark, tables_dir).select("batch_id", F.col("airports_written").alias("rows"))
    return (top.join(written, "batch_id", "left")
            .select("batch_id", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "seconds"))


# SQL statements of the results (DuckDB dialect, tables as views under their names).
DURATION_HISTOGRAM_SQL = """
WITH r AS (SELECT DISTINCT * FROM batch_timings),
     b(le) AS (VALUES (0.005), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5), (0.75),
                      (1.0), (2.5), (5.0), (7.5), (10.0), ('Infinity'::DOUBLE))
SELECT r.metric, b.le::DOUBLE AS le, count(*) FILTER (WHERE r.seconds <= b.le) AS count,
       t.sum_seconds, t.total
FROM r CROSS JOIN b
JOIN (SELECT metric, sum(seconds) AS sum_seconds, count(*) AS total FROM r
      WHERE seconds IS NOT NULL GROUP BY metric) t ON t.metric = r.metric
WHERE r.seconds IS NOT NULL
GROUP BY r.metric, b.le, t.sum_seconds, t.total
"""

BATCH_RETRY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM batch_timings)
SELECT batch_id, count(DISTINCT attempt) AS attempts,
       count(DISTINCT attempt) FILTER (WHERE outcome = 'error') AS failed_attempts,
       arg_max(outcome, attempt * 2 + CASE WHEN outcome = 'error' THEN 1 ELSE 0 END) AS last_outcome
FROM r GROUP BY batch_id
HAVING max(attempt) > 1 OR bool_or(outcome = 'error')
"""
