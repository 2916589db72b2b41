"""Row numbers that no single task assigns."""

import random

from pyspark.sql import functions as F

from tarmac.operators.ordering import numbered


def test_numbers_run_through_groups_that_span_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None, "a", "a"]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, at long").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.g, r.at): r.row_no for r in numbered(df, ["at"], ["g"]).collect()}
        overall = [r.row_no for r in numbered(df, [F.desc("at")]).orderBy(F.desc("at")).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {(g, at): n for g in ("a", "b", None) for n, at in enumerate(sorted(a for x, a in rows if x == g), start=1)}
    assert got == want
    assert overall == list(range(1, 3001))


def test_no_rows_have_no_numbers(spark):
    assert numbered(spark.createDataFrame([], "at long"), ["at"]).collect() == []
