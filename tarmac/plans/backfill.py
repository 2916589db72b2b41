"""Messages for airports that the topic no longer carries, appended where the topic ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import records as R
from tarmac.plans.feed import TopicFeed
from tarmac.plans.files import continue_topic
from tarmac.plans.ingest import lookup_keys_without_messages
from tarmac.session import materialize, run_folder
from tarmac.sources.tables import read_table
from tarmac.spec import RecordSpec


def row_messages(rows: DataFrame, spec: RecordSpec) -> DataFrame:
    """Table rows as keyed JSON messages: every wire field with its column's value as text, and
    null for fields that no column stores."""
    column = {r.wire_name: r.column_name for r in spec.typed}
    fields = [(F.col(column[n]) if n in column else F.lit(None)).cast("string").alias(n) for n in spec.wire_names]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rows.select(F.encode(F.col(spec.key).cast("string"), "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))


def backfill_topic_from_lookup(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               topic: str = "airport_records") -> DataFrame:
    """Publish a message for each airport of the lookup table that a rebuild from the topic would
    lose, and return the messages as a consumer decodes them.

    They are written to ``out_dir`` as ``messages``, and rows that make no valid record as
    ``unpublished`` with their errors. Without missing airports nothing is written."""
    feed = TopicFeed(spark, tables_dir)
    spec = feed.spec
    missing = read_table(spark, tables_dir, "airport_lookup").join(lookup_keys_without_messages(spark, tables_dir), spec.key, "left_semi")
    checked = materialize(R.check(R.decode(row_messages(missing, spec), spec), spec))
    if checked.isEmpty():
        return checked.select("key", *spec.typed_columns)
    target = out_dir or run_folder(spark, "backfill")
    R.reject_rows(checked, spec).select("key", F.col("value_text").alias("payload"), "errors").write.parquet(f"{target}/unpublished")
    messages = checked.where("rules_ok and widths_ok").select("key", "value")
    continue_topic(messages, feed.landed, topic, ["key", "value"]).write.parquet(f"{target}/messages")
    return R.decode(spark.read.parquet(f"{target}/messages"), spec).select("key", *spec.typed_columns)
