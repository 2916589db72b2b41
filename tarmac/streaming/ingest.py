"""The ingest stream: messages -> typed, validated records -> upserted lookup table.

Each micro-batch is decoded once and held in files while it is processed, so that all its outputs
see the same rows. What it writes grows with the batch, not with the table:

* the table: its rows lie in buckets by key, each with the place in message order of the record it
  was written from. A batch rewrites only the buckets of its keys, and a record changes a
  row only if it is the later one, so it does not matter in which order files arrive or
  whether a later one repeats messages;
* the quarantine: rejected records with payload, position and reasons, in a folder per
  logged batch and micro-batch; a replay replaces its own folders;
* the audit: one narrow row per landed message, from which the stage counts are taken;
* the gauge: per-country labelled counts of the table after the batch, written as a new
  version. One is added and taken off per row that the changed buckets have and had, so the table
  is counted only once; a failed refresh leaves the last good label set in place, from which
  the next one goes on.

Bad data never stops the stream (it is quarantined); I/O errors propagate, so the batch is
not committed and replays from the checkpoint. When a batch log of an earlier consumer is
given, records carry its batch ids and are ordered by them, so one micro-batch may apply
several logged batches in their order with the same result.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators import records as R
from tarmac.operators import reports
from tarmac.operators.upsert import latest_per_key, replace_rows, to_table_rows
from tarmac.plans.ingest import REJECT_BATCH, REJECT_ROW, batch_changes, discarded_batches, merged_changes
from tarmac.plans.timings import count_stages, written_key
from tarmac.sources.topic import MESSAGE_ID, MESSAGE_ORDER, attach_batches, one_per_message
from tarmac.spec import RecordSpec
from tarmac.streaming.buckets import BucketedTable
from tarmac.streaming.store import VersionedTable, held, path_exists

log = logging.getLogger(__name__)


QUARANTINE = ("topic string, partition int, offset bigint, payload string, "
              "errors array<struct<field: string, rule: string>>, batch_id bigint, epoch bigint")
AUDIT = "topic string, partition int, offset bigint, batch_id bigint, parsed boolean, written bigint, epoch bigint"

TIMINGS = "batch_id bigint, attempt int, metric string, outcome string, seconds double, recorded_at timestamp"


class IngestJob:
    """Upsert a message stream into a lookup table that is kept under ``root``.

    Under ``reject_batch`` the changes of each micro-batch are kept instead and applied whenever the
    table is read, as a late record can still discard its batch; records of that batch from
    earlier micro-batches then leave the table but not for the quarantine."""

    #: Columns that say which of two records of a key is the later one.
    order = MESSAGE_ORDER

    def __init__(self, spark: SparkSession, spec: RecordSpec, root: str, initial_table: DataFrame,
                 batch_log: DataFrame | None = None, policy: str = REJECT_ROW,
                 sql_table=None, keep_versions: int | None = None):
        self.spark = spark
        self.spec = spec
        self.root = root.rstrip("/")
        self.initial_table = initial_table.select(*spec.table_columns)
        self.batch_log = batch_log
        self.policy = policy
        self.sql_table = sql_table   # optional JdbcLookupTable receiving each batch's merge
        # With keep_versions, old gauge versions this job wrote are dropped once newer ones exist.
        # That takes the files from under DataFrames still reading an old version.
        self.table_store = BucketedTable(spark, f"{self.root}/table", spec.key)
        self.change_store = VersionedTable(spark, f"{self.root}/changes")
        self.gauge_store = VersionedTable(spark, f"{self.root}/gauge", keep=keep_versions)
        self.quarantine_path = f"{self.root}/quarantine"
        self.audit_path = f"{self.root}/audit"
        self.timings_path = f"{self.root}/timings"
        self.checkpoint = f"{self.root}/checkpoint"
        self._seconds: dict[str, tuple[str, float]] = {}

    # -- one micro-batch ---------------------------------------------------------------
    def checked(self, batch: DataFrame, epoch_id: int) -> DataFrame:
        """The batch's landed rows as checked records, slimmed before their batches are looked up, which may
        shuffle them. Copies of a message stay: removing them here would shuffle every payload, and those in
        other micro-batches would remain."""
        records = self.slim(R.check(R.decode(batch, self.spec), self.spec).drop("key", "value"))
        if "batch_id" in batch.columns:   # looked up before
            return records
        if self.batch_log is None:
            return records.withColumn("batch_id", F.lit(epoch_id).cast("bigint"))
        # Messages that the log does not cover yet follow all logged batches.
        next_id = (self.batch_log.agg(F.max("batch_id")).first()[0] or 0) + 1
        return attach_batches(records, self.batch_log).withColumn(
            "batch_id", F.coalesce("batch_id", F.lit(next_id + epoch_id).cast("bigint")))

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """One attempt at a micro-batch, timed whether or not it succeeds. Errors go on to the stream,
        which tries again."""
        self._seconds, began, outcome = {}, time.monotonic(), "error"
        try:
            self.process(batch, epoch_id)
            outcome = "ok"
        finally:
            self._seconds["batch_seconds"] = outcome, time.monotonic() - began
            self.write_timings(epoch_id)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        replay = path_exists(self.spark, f"{self.audit_path}/epoch={epoch_id}")   # the first thing an attempt writes
        with held(self.checked(batch, epoch_id), f"{self.root}/held") as checked:
            self.write_audit(checked, epoch_id)
            self.write_table(checked, epoch_id)
            self.write_quarantine(checked, epoch_id, replay)
            self.refresh_gauge(epoch_id)

    def slim(self, checked: DataFrame) -> DataFrame:
        """Checked records with what the outputs need, so that little is held and read again: no wire
        texts, and payloads only where the record may go to the quarantine."""
        rows = checked.drop(*[R.wire_col(c) for c in self.spec.typed_columns])
        if self.policy == REJECT_BATCH:   # any record may be discarded with its batch
            return rows
        return rows.withColumn("value_text", F.when(~(F.col("rules_ok") & F.col("widths_ok")), F.col("value_text")))

    @contextmanager
    def timed(self, metric: str) -> Iterator[None]:
        began, outcome = time.monotonic(), "error"
        try:
            yield
            outcome = "ok"
        finally:
            self._seconds[metric] = outcome, time.monotonic() - began

    def write_timings(self, epoch_id: int) -> None:
        """The readings of an attempt in a folder of its own."""
        attempts = VersionedTable(self.spark, f"{self.timings_path}/epoch={epoch_id}")
        attempt, now = (attempts.latest() or 0) + 1, datetime.now(timezone.utc)
        rows = [(epoch_id, attempt, metric, outcome, seconds, now) for metric, (outcome, seconds) in self._seconds.items()]
        try:
            attempts.write(attempt, self.spark.createDataFrame(rows, TIMINGS).coalesce(1))
        except Exception:   # a reading is worth less than the batch
            log.exception("readings of batch %s were not stored", epoch_id)

    def write_table(self, checked: DataFrame, epoch_id: int) -> None:
        changes = batch_changes(checked, self.spec, self.policy, self.order)
        if self.policy == REJECT_BATCH:
            if not self.change_store.complete(epoch_id) and not changes.isEmpty():
                with self.timed("upsert_seconds"):
                    self.change_store.write(epoch_id, changes)
            if self.sql_table is not None and self.change_store.complete(epoch_id):
                changes = merged_changes(self.change_store.read(epoch_id), self.spec, self.policy, self.order)
                self.sql_table.merge(to_table_rows(changes, self.spec), epoch_id)
            return
        changes = to_table_rows(changes, self.spec, *self.order).persist()
        try:
            size = changes.count()   # computes them before the write is timed
            if not size:
                return
            if self.table_store.complete(epoch_id):
                log.info("batch %s: table already complete, write skipped", epoch_id)
            else:
                with self.timed("upsert_seconds"):
                    self.upsert(changes, size, epoch_id)
            if self.sql_table is not None:   # idempotent: same rows, same result
                written = self.table_store.read(epoch_id).join(changes.select(self.spec.key), self.spec.key, "left_semi")
                self.sql_table.merge(written.select(*self.spec.table_columns), epoch_id)
        finally:
            changes.unpersist()

    def upsert(self, changes: DataFrame, size: int, epoch_id: int) -> None:
        if self.table_store.latest(before=epoch_id) is not None:
            self.table_store.update(epoch_id, changes, self.later_rows)
            return
        start = self.initial_table.select("*", *[F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in self.order])
        self.table_store.start(epoch_id, self.later_rows(start, changes), start.count() + size)

    def later_rows(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        """Of the rows of a key the one from the later record. Starting rows come before all records."""
        values = [c for c in self.spec.table_columns if c != self.spec.key]
        return latest_per_key(rows.unionByName(changes), [self.spec.key], self.order, values)

    def started(self) -> bool:
        """Whether a run has written to the table before."""
        return (self.change_store if self.policy == REJECT_BATCH else self.table_store).latest() is not None

    def write_quarantine(self, checked: DataFrame, epoch_id: int, replay: bool = True) -> None:
        """Rejects in a folder per logged batch and micro-batch; a replay replaces its own folders, one after
        the other. A first attempt has none to replace and only adds its own.
        Under ``reject_batch`` every record of a discarded batch goes there too, its own
        failures followed by the entry (batch_id, discarded)."""
        rejects = R.reject_rows(checked, self.spec)
        if self.policy == REJECT_BATCH:
            bad = discarded_batches(checked).withColumn("_discarded", F.lit(True))
            marked = checked.join(bad, "batch_id", "left").withColumn(
                "_discarded", F.coalesce(F.col("_discarded"), F.lit(False)))
            rejects = (marked.where(~(F.col("rules_ok") & F.col("widths_ok")) | F.col("_discarded"))
                       .withColumn("errors", F.when(F.col("_discarded"), F.concat(
                           R.errors(self.spec), F.array(F.struct(F.lit("batch_id").alias("field"),
                                                                 F.lit("discarded").alias("rule")))))
                                   .otherwise(R.errors(self.spec))))
        rejects = rejects.select(*MESSAGE_ID, F.col("value_text").alias("payload"), "errors", "batch_id",
                                 F.lit(epoch_id).alias("epoch"))
        (rejects.hint("rebalance", "batch_id").write.mode("overwrite" if replay else "append")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "epoch").parquet(self.quarantine_path))

    def write_audit(self, checked: DataFrame, epoch_id: int) -> None:
        """What became of each landed message, in the micro-batch's folder, replaced on replay."""
        (checked.select(*MESSAGE_ID, "batch_id", "parsed", written_key(self.spec).cast("bigint").alias("written"))
         .write.mode("overwrite").parquet(f"{self.audit_path}/epoch={epoch_id}"))

    def refresh_gauge(self, epoch_id: int) -> None:
        try:
            if not self.gauge_store.complete(epoch_id):
                self.gauge_store.write(epoch_id, self.gauge_after(epoch_id))
        except Exception:   # keep the last good label set; the next batch refreshes again
            log.exception("gauge refresh after batch %s failed; last good labels kept", epoch_id)

    def gauge_after(self, epoch_id: int) -> DataFrame:
        """The last gauge changed by the rows that the table has gained and lost since."""
        last = self.gauge_store.latest(before=epoch_id)
        older = None if last is None else self.table_store.latest(before=last + 1)
        newer = self.table_store.latest(before=epoch_id + 1)
        if self.policy == REJECT_BATCH or older is None or newer is None:
            return reports.gauge_counts(self.table().select("country"))
        was, now = (reports.gauge_counts(rows) for rows in self.table_store.difference(older, newer))
        counts = self.gauge_store.read(last).unionByName(now).unionByName(was.withColumn("count", -F.col("count")))
        return counts.groupBy("country").agg(F.sum("count").alias("count")).where("count > 0")

    # -- the stream --------------------------------------------------------------------
    def start(self, messages: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        writer = (messages.writeStream.foreachBatch(self.process_batch)
                  .outputMode("append").option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run(self, messages: DataFrame) -> None:
        """Process everything available now, then stop; raise if the stream failed."""
        q = self.start(messages, available_now=True)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

    # -- outputs -------------------------------------------------------------------------
    def table(self) -> DataFrame:
        if not self.started():
            return self.initial_table
        if self.policy == REJECT_BATCH:
            folders = [self.change_store.path(v) for v in self.change_store.versions()]
            changes = merged_changes(self.spark.read.parquet(*folders), self.spec, self.policy, self.order)
            return replace_rows(self.initial_table, to_table_rows(changes, self.spec), self.spec.key)
        return self.table_store.read(self.table_store.latest()).select(*self.spec.table_columns)

    def quarantine(self) -> DataFrame:
        """One row per rejected message, however many micro-batches brought copies of it."""
        return one_per_message(self.spark.read.schema(QUARANTINE).parquet(self.quarantine_path)).drop("epoch")

    def audit(self) -> DataFrame:
        """Stage counts per batch that the stream has read messages of."""
        landed = self.spark.read.schema(AUDIT).parquet(self.audit_path)
        return count_stages(landed.groupBy(*MESSAGE_ID).agg(
            *[F.min(c).alias(c) for c in ("batch_id", "parsed", "written")], F.count(F.lit(1)).alias("copies")))

    def timings(self) -> DataFrame:
        """The time of every attempt at a micro-batch and of its table write."""
        return self.spark.read.schema(TIMINGS).option("recursiveFileLookup", "true").parquet(self.timings_path)

    def timed_records(self) -> DataFrame:
        """Per metric and outcome: readings, their seconds, and the distinct messages behind them, of
        which only writable records count for the table write."""
        readings = self.timings()
        sums = readings.groupBy("metric", "outcome").agg(F.count("*").alias("readings"), F.sum("seconds").alias("seconds"))
        read = self.spark.read.schema(AUDIT).parquet(self.audit_path).select(*MESSAGE_ID, "written", "epoch")
        behind = (readings.select("metric", "outcome", F.col("batch_id").alias("epoch")).distinct().join(read, "epoch")
                  .where("metric = 'batch_seconds' or written is not null").select("metric", "outcome", *MESSAGE_ID).distinct())
        records = behind.groupBy("metric", "outcome").agg(F.count("*").alias("records"))
        return (sums.join(records, ["metric", "outcome"], "left")
                .select("metric", "outcome", F.coalesce("records", F.lit(0)).alias("records"), "readings", "seconds"))

    def gauge(self) -> DataFrame:
        g = self.gauge_store.read()
        return g if g is not None else reports.gauge_counts(self.table().select("country"))
