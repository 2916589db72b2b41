"""Grouped counts and rankings over a keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.text import gauge_label
from tarmac.operators.ordering import numbered


def count_by(table: DataFrame, column: str) -> DataFrame:
    """Rows per exact value; NULL and '' are groups of their own. Partial counts are
    combined map-side, so a dominant value costs one row per map task."""
    return table.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def _rank_order(group: str) -> list[Column]:
    # Count descending, then the group value ascending by code point (binary collation), NULL last.
    return [F.desc("count"), F.asc_nulls_last(group)]


def rank_counts(counts: DataFrame, group: str) -> DataFrame:
    """Rank every group: 1, 2, 3 ... without gaps or shared ranks, however many groups there are."""
    return numbered(counts, _rank_order(group), out="rank").select(F.col("rank").cast("int").alias("rank"), group, "count")


def top_counts(counts: DataFrame, group: str, n: int) -> DataFrame:
    """The first ``n`` ranks; ``0`` or ``None`` keeps every group, a negative ``n`` is
    refused. The limit is planned as a per-partition top-n before one small merge, so only
    ``n`` rows per partition move."""
    if n is not None and n < 0:
        raise ValueError(f"top_n must be 0, None or positive, not {n}")
    if not n:
        return rank_counts(counts, group)
    top = counts.orderBy(*_rank_order(group)).limit(n)
    w = Window.orderBy(*_rank_order(group))
    return top.select(F.row_number().over(w).alias("rank"), group, "count")


def gauge_counts(table: DataFrame, column: str = "country") -> DataFrame:
    """Full labelled count set for a metrics gauge: NULL and '' merge into 'Unknown'."""
    return (table.groupBy(gauge_label(F.col(column)).alias(column))
            .agg(F.count(F.lit(1)).alias("count")))
