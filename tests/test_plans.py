"""Plan shape: the properties that keep the jobs fast and safe at scale."""

import re

from pyspark.sql import functions as F

from tarmac.operators.upsert import latest_per_key
from tarmac.plans import ingest, records, topic


def plan_of(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_plan(spark, sf001):
    plan = plan_of(ingest.ingest_topic_batch(spark, sf001))
    assert plan.count("from_json(") == 1                       # one parse per message
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan                        # no window over the whole topic


def test_last_record_is_combined_before_the_shuffle(spark):
    # One key holds a third of the rows, made up for the test.
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("o"), (F.col("id") * 2).alias("v"))
    out = latest_per_key(df, ["k"], ["o"], ["v"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"partial_max", plan)
    assert out.where("k = 7").first().o == 29997


def test_parquet_scans_are_pruned(spark, sf001):
    plan = plan_of(records.key_version_counts(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "topic_messages" in line]
    assert scans
    for line in scans:
        cols = {c.split("#")[0] for c in line.split("FileScan parquet [")[1].split("]")[0].split(",")}
        assert cols == {"value", "topic", "partition", "offset"}


def test_range_join_is_an_equi_join(spark, sf001):
    plan = plan_of(topic.offset_gaps(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
