"""Per-batch history of the lookup table's country counts, computed set-wise.

Applying batches one by one is a fold; here it is unrolled into joins and windows:

1. per (batch, airport) the last writable record of the batch gives the airport's country
   after that batch (one partial-aggregated row per key and batch, so hot keys are cheap);
2. ``lag`` over an airport's change rows (at most one per batch) gives the country it
   left, the starting table supplying the first one;
3. +1 / -1 events summed per (batch, country) are the count deltas, and a running sum per
   country over its delta rows, added to the starting count, is the count after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.text import cut_to_width
from tarmac.operators.upsert import latest_per_key
from tarmac.plans.feed import TopicFeed
from tarmac.session import materialize
from tarmac.sources.tables import read_table

GROUP = "country"


def _events(spark: SparkSession, tables_dir: str):
    feed = TopicFeed(spark, tables_dir)
    key = feed.spec.key
    recs = (feed.arrivals.where("rules_ok and widths_ok").withColumn(key, F.col(key).cast("bigint"))
            .withColumn(GROUP, cut_to_width(F.col(GROUP), feed.spec.rule(GROUP).max_width)))
    per_batch = latest_per_key(recs, ["batch_id", key], ["partition", "offset"], [GROUP])
    start = read_table(spark, tables_dir, "airport_lookup").select(
        key, F.col(GROUP).alias("_start"), F.lit(True).alias("_known"))
    w = Window.partitionBy(key).orderBy("batch_id")
    ev = (per_batch.join(start, key, "left")
          .withColumn("_n", F.row_number().over(w))
          .withColumn("_prev", F.lag(GROUP).over(w))
          .withColumn("_had", (F.col("_n") > 1) | F.col("_known").isNotNull())
          .withColumn("_left", F.when(F.col("_n") > 1, F.col("_prev")).otherwise(F.col("_start"))))
    moved = ev.where(~F.col("_had") | ~F.col(GROUP).eqNullSafe(F.col("_left")))
    plus = moved.select("batch_id", F.col(GROUP), F.lit(1).alias("d"))
    minus = moved.where("_had").select("batch_id", F.col("_left").alias(GROUP), F.lit(-1).alias("d"))
    deltas = materialize(plus.unionByName(minus).groupBy("batch_id", GROUP)
                         .agg(F.sum("d").cast("bigint").alias("delta")).where(F.col("delta") != 0))
    initial = (read_table(spark, tables_dir, "airport_lookup").groupBy(GROUP)
               .agg(F.count(F.lit(1)).alias("initial")))
    return feed, deltas, initial


def _null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    r = right.withColumnRenamed(GROUP, "_g")
    j = left.join(r, left[GROUP].eqNullSafe(r["_g"]), how)
    return j.withColumn(GROUP, F.coalesce(F.col(GROUP), F.col("_g")) if how == "full_outer"
                        else F.col(GROUP)).drop("_g")


def country_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (batch, country) whose airport count changed: the delta and the count after."""
    _, deltas, initial = _events(spark, tables_dir)
    w = Window.partitionBy(GROUP).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    j = _null_safe_join(deltas, initial, "left")
    return j.select("batch_id", GROUP, "delta",
                    (F.coalesce(F.col("initial"), F.lit(0)) + F.sum("delta").over(w)).cast("bigint")
                    .alias("count"))


def country_ranking_history(spark: SparkSession, tables_dir: str, top_n: int = 20) -> DataFrame:
    """The top ``top_n`` countries of the lookup table after every batch of the batch log.

    Only countries that can reach the top are expanded over the batches: a country whose
    highest count ever is below the ``top_n``-th largest lowest-ever count is beaten at
    every batch by at least ``top_n`` countries, so it is dropped before densifying."""
    feed, deltas, initial = _events(spark, tables_dir)
    batches = feed.batch_log.select("batch_id").distinct()
    # One row per batch: a dense batch index over the (small) batch list.
    idx = batches.select("batch_id", F.row_number().over(Window.orderBy("batch_id")).alias("i"))
    w = Window.partitionBy(GROUP).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    changes = _null_safe_join(deltas.join(idx, "batch_id"), initial, "left")
    changes = changes.select(GROUP, "i", (F.coalesce(F.col("initial"), F.lit(0))
                                          + F.sum("delta").over(w)).alias("count"))
    starts = (_null_safe_join(initial, deltas.select(GROUP).distinct().withColumn("_c", F.lit(1)), "full_outer")
              .select(GROUP, F.lit(0).alias("i"), F.coalesce(F.col("initial"), F.lit(0)).cast("bigint").alias("count")))
    steps = starts.unionByName(changes.select(GROUP, "i", F.col("count").cast("bigint")))
    bounds = materialize(steps.groupBy(GROUP).agg(F.min("count").alias("lo"), F.max("count").alias("hi")))
    floor_row = bounds.orderBy(F.desc("lo")).limit(top_n).agg(F.min("lo"), F.count(F.lit(1))).first()
    floor = floor_row[0] if floor_row[1] >= top_n else 0
    keep = bounds.where((F.col("hi") >= F.lit(floor)) & (F.col("hi") > 0)).select(GROUP)
    steps = _null_safe_join(steps, keep.withColumn("_keep", F.lit(1)), "inner")
    n = idx.agg(F.max("i")).first()[0] or 0
    wn = Window.partitionBy(GROUP).orderBy("i")
    spans = steps.select(GROUP, "count", "i", F.lead("i").over(wn).alias("_next"))
    first = F.greatest(F.col("i"), F.lit(1))
    last = F.coalesce(F.col("_next") - 1, F.lit(n))
    # sequence() counts down when start > stop, so empty spans get an empty array.
    span = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    dense = spans.select(GROUP, "count", F.explode(span).alias("i"))
    dense = dense.where((F.col("count") > 0) & (F.col("i") >= 1) & (F.col("i") <= n))
    ranked = dense.join(idx, "i").withColumn(
        "rank", F.row_number().over(Window.partitionBy("batch_id")
                                     .orderBy(F.desc("count"), F.asc_nulls_last(GROUP))))
    return ranked.where(F.col("rank") <= top_n).select("batch_id", F.col("rank").cast("int"), GROUP, "count")


def airport_country_flapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports whose country changes and later changes back (A -> B -> A) across batches,
    a sign of producers competing for one key. Per airport: flaps, the number of batches
    that set the country back to the value it had two changes before."""
    feed = TopicFeed(spark, tables_dir)
    key = feed.spec.key
    recs = (feed.arrivals.where("rules_ok and widths_ok").withColumn(key, F.col(key).cast("bigint"))
            .withColumn(GROUP, cut_to_width(F.col(GROUP), feed.spec.rule(GROUP).max_width)))
    per_batch = latest_per_key(recs, ["batch_id", key], ["partition", "offset"], [GROUP])
    start = read_table(spark, tables_dir, "airport_lookup").select(
        key, F.lit(-1).cast("bigint").alias("batch_id"), F.col(GROUP))
    states = per_batch.select(key, "batch_id", GROUP).unionByName(start)
    w = Window.partitionBy(key).orderBy("batch_id")
    # Keep only real changes of country (null-safe), then compare with two changes back.
    changes = (states.withColumn("_prev", F.lag(GROUP).over(w))
               .withColumn("_first", F.row_number().over(w) == 1)
               .where(F.col("_first") | ~F.col(GROUP).eqNullSafe(F.col("_prev")))
               .select(key, "batch_id", GROUP))
    flaps = (changes.withColumn("_back2", F.lag(GROUP, 2).over(w))
             .withColumn("_n", F.row_number().over(w))
             .where((F.col("_n") >= 3) & F.col(GROUP).eqNullSafe(F.col("_back2"))))
    return flaps.groupBy(key).agg(F.count(F.lit(1)).alias("flaps"))
