"""Every version of each row of the lookup table, and where the records of landed files went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators import records as R
from tarmac.operators.upsert import latest_per_key, replace_rows, to_table_rows
from tarmac.plans.feed import TopicFeed
from tarmac.plans.files import file_changes, typed_file_records
from tarmac.plans.ingest import batch_changes
from tarmac.session import materialize
from tarmac.sources.landing import landed_records
from tarmac.sources.tables import read_table
from tarmac.sources.topic import MESSAGE_ID, MESSAGE_ORDER


def lookup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version of an airport's row during the ingest, with the batches that began and ended it.

    A batch that writes equal values begins no version. Messages outside the batch log belong to
    no batch and are left out. Grouping by batch first leaves at most one row per airport and
    batch, so the window over a hot airport stays as short as the log."""
    feed = TopicFeed(spark, tables_dir)
    spec, key = feed.spec, feed.spec.key
    columns = [c for c in spec.table_columns if c != key]
    writes = latest_per_key(feed.arrivals.where("rules_ok and widths_ok and batch_id is not null"), ["batch_id", key],
                            ["partition", "offset"], [c for c in spec.typed_columns if c != key])
    rows = to_table_rows(writes.withColumn("from_batch", F.col("batch_id")), spec, "from_batch")
    start = read_table(spark, tables_dir, "airport_lookup").select(*spec.table_columns, F.lit(None).cast("bigint").alias("from_batch"))

    by_batch = Window.partitionBy(key).orderBy(F.asc_nulls_first("from_batch"))
    row = F.struct(*columns)
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col("_before")[c])
    begun = (start.unionByName(rows).withColumn("_before", F.lag(row).over(by_batch))
             .where(F.col("_before").isNull() | ~same))
    return begun.select(key, F.row_number().over(by_batch).alias("version"), "from_batch",
                        F.lead("from_batch").over(by_batch).alias("to_batch"), *columns)


def reconcile_files_with_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each airport of the landed files, whether its last valid record is what the lookup table
    holds after the ingest, and if not, which columns differ or where it was lost.

    Only messages and table rows of airports in the files are kept, and each payload is decoded
    once for both the table and the message counts."""
    feed = TopicFeed(spark, tables_dir)
    spec, key = feed.spec, feed.spec.key
    files = landed_records(read_table(spark, tables_dir, "landing_files"))
    source = materialize(file_changes(R.check(typed_file_records(files, spec), spec), spec))
    named = source.select(key)

    arrivals = feed.arrivals.withColumn(key, F.col(key).cast(spec.table_type(spec.rule(key)))).join(named, key, "left_semi")
    arrivals = materialize(arrivals.select(*dict.fromkeys(
        [*MESSAGE_ID, *MESSAGE_ORDER, *spec.typed_columns, "rules_ok", "widths_ok"])))
    messages = arrivals.select(*MESSAGE_ID, key).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("messages"))
    start = read_table(spark, tables_dir, "airport_lookup").select(*spec.table_columns).join(named, key, "left_semi")
    target = replace_rows(start, to_table_rows(batch_changes(arrivals, spec), spec), key)

    compared = [c for c in spec.typed_columns if c != key]
    joined = (source.join(target.select(key, F.struct(*compared).alias("_target")), key, "left")
              .join(messages, key, "left").withColumn("messages", F.coalesce("messages", F.lit(0).cast("bigint"))))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_target")[c]), F.lit(c)) for c in compared]))
    lost = F.col("_target").isNull()
    differing = F.when(lost, F.array().cast("array<string>")).otherwise(differing)
    status = (F.when(lost & (F.col("messages") == 0), "unpublished").when(lost, "rejected")
              .when(F.size("differing") == 0, "same").otherwise("different"))
    return joined.withColumn("differing", differing).select(key, status.alias("status"), "messages", "differing")
