"""Estimates from mergeable sketches, combined map-side like any aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.feed import TopicFeed
from tarmac.session import materialize


LG_K = 14   # HLL sketch size: 2^14 buckets, about 0.8% relative standard error


def distinct_estimate(column: str, lg_k: int = LG_K):
    """Distinct-count estimate from a DataSketches HLL sketch: exact while the sketch is
    still a list of hash coupons (small groups), about 1/sqrt(2^lg_k) error beyond;
    sketches merge map-side like any partial aggregate."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_distinct_airports_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact country text, an estimate of distinct airports over all writable versions."""
    feed = TopicFeed(spark, tables_dir)
    return (feed.valid.groupBy("country")
            .agg(distinct_estimate(feed.spec.key).alias("airports")))


def approx_heavy_airports(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Airport ids holding more than ``share`` of all identified messages.

    Counts per id are combined map-side in the same pass that reads the topic (so a hot id
    costs one partial row per task); the threshold needs the total, one scalar summed over
    the per-id counts, never over the messages again."""
    feed = TopicFeed(spark, tables_dir)
    key = feed.spec.key
    counts = materialize(feed.typed.where(F.col(key).isNotNull())
                         .groupBy(key).agg(F.count(F.lit(1)).alias("messages")))
    total = counts.agg(F.sum("messages")).first()[0] or 0
    return counts.where(F.col("messages") > F.lit(share * total))
