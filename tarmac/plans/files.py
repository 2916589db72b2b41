"""Jobs over landed CSV files and ZIP archives: scans, inventory, quarantine, publishing
keyed messages and loading the lookup table directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.casts import typed_value
from tarmac.operators import records as R
from tarmac.operators.ordering import numbered
from tarmac.operators.upsert import to_table_rows, upsert
from tarmac.plans.ingest import batch_changes
from tarmac.session import materialize, run_folder
from tarmac.sources import landing
from tarmac.sources.tables import read_spec, read_table, table_path
from tarmac.spec import RecordSpec, wire_column

FILE_ORDER = ["path", "member", "row_no"]
RECORD_CAP = 10_000
PARTITIONS = 12


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def _texts(spec: RecordSpec) -> list:
    return [landing.field_at(i).alias(wire_column(n)) for i, n in enumerate(spec.wire_names)]


def scan_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the landed files that are not ZIP archives, all values as text,
    header fields mapped in order to the wire columns."""
    spec = read_spec(spark, tables_dir)
    recs = landing.landed_records(_files(spark, tables_dir)).where(F.col("member").isNull())
    return recs.select("path", "row_no", *_texts(spec))


def expand_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the CSV members of landed ZIP archives, with path, member and number."""
    spec = read_spec(spark, tables_dir)
    recs = landing.landed_records(_files(spark, tables_dir)).where(F.col("member").isNotNull())
    return recs.select("path", "member", "row_no", *_texts(spec))


def landing_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: its kind by content, CSV members, records and malformed records."""
    return landing.landed_inventory(_files(spark, tables_dir))


def csv_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose field count differs from their header, with where they came from."""
    recs = landing.landed_records(_files(spark, tables_dir))
    return (recs.where(F.size("fields") != F.size("header"))
            .select("path", "member", "row_no", F.size("fields").alias("fields")))


def file_messages(records: DataFrame, spec: RecordSpec) -> DataFrame:
    """Keyed JSON messages from file records: the key is the id text (``None`` when the
    record lacks it), the value a JSON object of every header name and its text or null."""
    key_wire = spec.rule(spec.key).wire_name
    has_key = F.array_contains(F.col("header"), key_wire)
    key_text = F.when(~has_key, F.lit("unknown")).otherwise(
        F.coalesce(landing.field_by_name(key_wire), F.lit("None")))
    named = F.transform(F.col("header"), lambda n, i: F.struct(n.alias("name"), F.try_element_at(F.col("fields"), i + 1).alias("text")))
    # Of columns with the same name the last one counts.
    last = F.filter(named, lambda e, i: ~F.array_contains(F.slice(F.col("header"), i + 2, F.size("header")), e["name"]))
    value = F.to_json(F.map_from_entries(last))
    return records.select(*FILE_ORDER, F.encode(key_text, "UTF-8").alias("key"),
                          F.encode(value, "UTF-8").alias("value"))


def continue_topic(messages: DataFrame, landed: DataFrame | None, topic: str, order: list[str]) -> DataFrame:
    """Keyed messages with all columns of the topic. The key decides the partition, where offsets
    go on without gaps from the last landed one, or from 0, in the given order."""
    dealt = numbered(messages.withColumn("partition", (F.crc32("key") % PARTITIONS).cast("int")), order, ["partition"], "_no")
    if landed is None:
        dealt = dealt.withColumn("_last", F.lit(-1))
    else:
        last = landed.where(F.col("topic") == topic).groupBy(F.col("partition").alias("_to")).agg(F.max("offset").alias("_last"))
        dealt = dealt.join(last, F.col("partition") == F.col("_to"), "left")
    return dealt.select(*messages.columns, F.lit(topic).alias("topic"), "partition", (F.coalesce("_last", F.lit(-1)) + F.col("_no")).alias("offset"),
                        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def publish_landing_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          topic: str = "airport_records", cap: int | None = RECORD_CAP,
                          landed: DataFrame | None = None) -> DataFrame:
    """Publish the first ``cap`` landed records in file order as keyed JSON messages.

    The cap is taken in file order before any validation. Offsets rise in file order without gaps,
    from 0 or after those of ``landed``, the topic so far. Messages are written to a folder
    with the topic's columns (:func:`write_to_kafka` sends the same rows to a broker), and
    the counts of records read, capped and sent to ``<out>/counts``; nothing is written
    when no record is read. Returns the published rows read back."""
    from tarmac.plans.bootstrap import ensure_lookup_table
    spec = read_spec(spark, tables_dir)
    ensure_lookup_table(spark, spec, location=table_path(tables_dir, "airport_lookup"))
    target = out_dir or run_folder(spark, "published")
    recs = materialize(landing.landed_records(_files(spark, tables_dir)))   # parsed once
    read = recs.count()
    schema = "path string, member string, row_no int, key binary, value binary"
    if read == 0:
        return spark.createDataFrame([], schema)
    recs = recs.orderBy(F.asc("path"), F.asc_nulls_first("member"), F.asc("row_no"))
    if cap is not None:
        recs = recs.limit(cap)
    msgs = continue_topic(file_messages(recs, spec), landed, topic, FILE_ORDER)
    msgs.write.mode("errorifexists").parquet(f"{target}/messages")
    published = spark.read.parquet(f"{target}/messages")
    sent = published.count()
    capped = read if cap is None else min(read, cap)
    spark.createDataFrame([(read, capped, sent)], "read bigint, capped bigint, sent bigint") \
        .write.mode("errorifexists").parquet(f"{target}/counts")
    return published.select(*FILE_ORDER, "key", "value")


def write_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send keyed messages to a Kafka topic (needs Spark's Kafka connector)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def typed_file_records(records: DataFrame, spec: RecordSpec, *others: str) -> DataFrame:
    """File records typed like message payloads, the wire texts taken by header name. ``others``
    names further columns to keep."""
    wire = [landing.field_by_name(r.wire_name).alias(R.wire_col(r.column_name)) for r in spec.typed]
    df = records.select(*FILE_ORDER, *others, *wire)
    return df.select("*", *[typed_value(F.col(R.wire_col(r.column_name)), r.data_type)
                            .alias(r.column_name) for r in spec.typed])


def file_changes(checked: DataFrame, spec: RecordSpec) -> DataFrame:
    """Per key, the last writable record in file order, aligned to the table. A NULL member, that
    of a plain file, comes first."""
    return to_table_rows(batch_changes(checked, spec, order=FILE_ORDER), spec)


def load_files_to_lookup(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Load every landed record straight into the lookup table (no topic, no cap): each
    airport takes its last valid record in file order; rejected records are quarantined
    with path and record number; with no valid record the table is returned unchanged."""
    spec = read_spec(spark, tables_dir)
    recs = landing.landed_records(_files(spark, tables_dir))
    checked = materialize(R.check(typed_file_records(recs, spec), spec))
    rejects = R.reject_rows(checked, spec).select(*FILE_ORDER, "errors")
    rejects.write.mode("errorifexists").parquet(quarantine_dir or run_folder(spark, "file_rejects"))
    start = read_table(spark, tables_dir, "airport_lookup").select(*spec.table_columns)
    return upsert(start, file_changes(checked, spec), spec.key)
