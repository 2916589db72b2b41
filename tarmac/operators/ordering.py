"""Order-dependent operators, split so that no task holds a whole group or topic partition."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import materialize

BLOCK = 1 << 16


def prior_max(df: DataFrame, groups: list[str], order: str, value: str, out: str,
              block: int = BLOCK) -> DataFrame:
    """Add ``out`` = the greatest ``value`` among earlier rows (lower ``order``) of the group.

    A running maximum computed in two levels so that a hot group is split across tasks:
    rows are cut into blocks of ``block`` consecutive order values; each block's maximum
    is one aggregated row; a window over those few rows per group gives the maximum of all
    earlier blocks; a window per block finishes the running maximum inside it.
    """
    b = F.floor(F.col(order) / F.lit(block))
    df = df.withColumn("_blk", b)
    per_block = df.groupBy(*groups, "_blk").agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*groups, "_blk", F.max("_bmax").over(wb).alias("_before"))
    wr = Window.partitionBy(*groups, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.withColumn("_inner", F.max(value).over(wr))
    joined = inner.join(carried, [*groups, "_blk"], "left")
    return (joined.withColumn(out, F.greatest("_before", "_inner"))
            .drop("_blk", "_before", "_inner"))


def numbered(rows: DataFrame, order: Sequence[str | Column], groups: Sequence[str] = (), out: str = "row_no") -> DataFrame:
    """Add ``out`` = 1, 2, 3 ... within each group, or over all rows without ``groups``.

    The rows are dealt out by ranges of groups and order, so a large group spans several
    partitions. Each counts its own rows; how many rows of the group earlier partitions hold,
    a sum over at most one number per partition, is added. ``order`` has to tell rows apart
    for numbers that are the same each time."""
    parts = materialize(rows.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id()))
    sizes = parts.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups or [F.lit(0)]).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    names = {g: f"_group_{i}" for i, g in enumerate(groups)}
    offsets = (sizes.withColumn("_before", F.sum("_n").over(earlier)).where("_before is not null")
               .select(F.col("_part").alias("_of"), "_before", *[F.col(g).alias(n) for g, n in names.items()]))
    inside = Window.partitionBy("_part", *groups).orderBy(*order)
    same = reduce(and_, (F.col(g).eqNullSafe(F.col(n)) for g, n in names.items()), F.col("_part") == F.col("_of"))
    return (parts.withColumn(out, F.row_number().over(inside)).join(offsets, same, "left")
            .withColumn(out, F.col(out) + F.coalesce("_before", F.lit(0))).drop("_part", "_of", "_before", *names.values()))
