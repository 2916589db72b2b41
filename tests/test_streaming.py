"""The stream jobs give the same results as the batch plans over the same landed tables."""

import json

import pytest
from comparison import rows
from pyspark.sql import functions as F

from tarmac.operators import records as R
from tarmac.operators import reports
from tarmac.plans import ingest, records, topic, timings
from tarmac.plans.feed import TopicFeed
from tarmac.session import settings
from tarmac.sources.topic import ENVELOPE
from tarmac.streaming import jobs
from tarmac.streaming.buckets import BucketedTable
from tarmac.streaming.ingest import IngestJob
from tarmac.streaming.store import VersionedTable


def same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def test_ingest_stream_equals_batch_plan(spark, folder):
    job = jobs.ingest_job(spark, folder)
    job.run(jobs.topic_messages_stream(spark, folder))
    same(job.table(), ingest.ingest_topic_batch(spark, folder))
    q = job.quarantine().select("partition", "offset", "payload", "errors")
    same(q, records.reject_report(spark, folder))
    same(job.gauge(), ingest.refresh_country_gauge_batch(spark, folder))
    stage = timings.stage_counts(spark, folder).where("messages > 0")
    same(job.audit().select(*stage.columns), stage)


def test_replayed_batch_skips_table_write_and_replaces_outputs(spark, folder, tmp_path):
    feed = TopicFeed(spark, folder)
    job = IngestJob(spark, feed.spec, str(tmp_path / "job"),
                    spark.read.parquet(f"{folder}/airport_lookup.parquet"), batch_log=feed.batch_log)
    batch = feed.landed
    job.process_batch(batch, 0)
    first = rows(job.table())
    written = job.table_store.lists.versions()
    job.process_batch(batch, 0)          # the same batch again, as after a crash before commit
    assert job.table_store.lists.versions() == written
    assert rows(job.table()) == first
    assert job.quarantine().count() == R.reject_rows(feed.checked, feed.spec).count()
    stored = spark.read.parquet(job.quarantine_path)
    assert stored.select("epoch").distinct().count() == 1
    assert stored.count() == R.reject_rows(feed.arrivals, feed.spec).count()


def test_only_a_replay_replaces_quarantine_folders(spark, folder, tmp_path, monkeypatch):
    """Replacing them takes one step after the other per logged batch, which a first attempt does without."""
    job, replays = jobs.ingest_job(spark, folder, str(tmp_path / "job")), []
    write = job.write_quarantine
    monkeypatch.setattr(job, "write_quarantine", lambda checked, epoch, replay: (replays.append(replay), write(checked, epoch, replay)))
    batch = spark.read.parquet(f"{folder}/topic_messages.parquet")
    stored = []
    for epoch in (0, 0, 1):
        job.process(batch, epoch)
        stored.append(rows(spark.read.parquet(job.quarantine_path).where(F.col("epoch") == epoch).drop("epoch")))
    assert replays == [False, True, False] and stored[0] == stored[1] == stored[2] and stored[0]


@pytest.mark.parametrize("policy", ["reject_row", "reject_batch"])
def test_batch_is_held_without_what_no_output_needs(spark, folder, policy, monkeypatch):
    job, held = jobs.ingest_job(spark, folder, policy=policy), []
    monkeypatch.setattr(job, "write_audit", lambda checked, epoch: held.append((checked.columns, checked.where(
        "rules_ok and widths_ok and value_text is not null").count(), checked.where("not (rules_ok and widths_ok) and value_text is not null").count())))
    job.process(spark.read.parquet(f"{folder}/topic_messages.parquet"), 0)
    (columns, written, rejected), = held
    assert not [c for c in columns if c.startswith(R.WIRE_PREFIX)]
    assert rejected > 0 and (written > 0) == (policy == "reject_batch")   # a discarded batch takes its good records along


@pytest.mark.parametrize("policy", ["reject_row", "reject_batch"])
def test_no_task_reads_as_much_of_a_batch_as_lies_in_one_input_partition(spark, folder, tmp_path, policy, monkeypatch):
    job, parts = jobs.ingest_job(spark, folder, str(tmp_path / "job"), policy), []
    monkeypatch.setattr(job, "write_audit", lambda checked, epoch: parts.extend(
        checked.groupBy(F.spark_partition_id()).agg(F.count("offset").alias("n")).collect()))
    small = {"parquet.block.size": "16384", "spark.sql.files.maxPartitionBytes": "16384", "spark.sql.files.openCostInBytes": "0"}
    with settings(spark, small):
        job.process(spark.read.parquet(f"{folder}/topic_messages.parquet").coalesce(1), 0)
    total = sum(p.n for p in parts)
    assert total == spark.read.parquet(f"{folder}/topic_messages.parquet").count() and max(p.n for p in parts) < total / 2
    assert not list((tmp_path / "job" / "held").iterdir())   # nothing is left of what was held


def test_topic_stream_jobs(spark, folder):
    same(jobs.read_topic_messages(spark, folder), topic.read_topic_messages_batch(spark, folder))
    same(jobs.hourly_message_volume(spark, folder), topic.hourly_message_volume_batch(spark, folder))


def test_atomic_and_rebuild_streams(spark, folder):
    same(jobs.ingest_topic_atomic_batches(spark, folder), ingest.ingest_topic_atomic_batches(spark, folder))
    same(jobs.rebuild_lookup_from_topic(spark, folder), ingest.rebuild_lookup_from_topic_batch(spark, folder))


def test_discarded_batches_are_quarantined_whole(spark, folder):
    job = jobs.ingest_job(spark, folder, policy="reject_batch")
    job.run(jobs.topic_messages_stream(spark, folder))
    feed = TopicFeed(spark, folder)
    checked = feed.checked
    bad = {r.batch_id for r in ingest.discarded_batches(checked).collect()}
    q = job.quarantine()
    in_bad = checked.where(F.col("batch_id").isin(list(bad))).count()
    rejected_elsewhere = R.reject_rows(checked.where(~F.col("batch_id").isin(list(bad))), feed.spec).count()
    assert q.count() == in_bad + rejected_elsewhere
    marked = q.where("exists(errors, e -> e.rule = 'discarded')")
    assert {r.batch_id for r in marked.select("batch_id").distinct().collect()} == bad


def test_failed_gauge_refresh_keeps_last_labels(spark, folder, tmp_path):
    feed = TopicFeed(spark, folder)
    job = IngestJob(spark, feed.spec, str(tmp_path / "g"),
                    spark.read.parquet(f"{folder}/airport_lookup.parquet"), batch_log=feed.batch_log)
    job.process_batch(feed.landed, 0)
    before = rows(job.gauge())
    job.table_store.latest = lambda before=None: (_ for _ in ()).throw(OSError("table store unreachable"))
    job.refresh_gauge(1)                      # fails; the stream keeps running
    assert rows(job.gauge()) == before


def test_old_versions_written_by_the_job_are_dropped(spark, folder, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "t"), keep=2)
    other = VersionedTable(spark, str(tmp_path / "t"))
    base = spark.read.parquet(f"{folder}/airport_lookup.parquet")
    other.write(0, base)                      # written by someone else: never removed
    for v in (1, 2, 3, 4):
        store.write(v, base.limit(v))
    assert store.versions() == [0, 3, 4]
    assert store.read().count() == 4


def test_several_micro_batches_chain_versions(spark, folder, tmp_path):
    """The topic arrives as three files in batch order, one file per trigger."""
    from tarmac.sources.topic import attach_batches, topic_stream
    feed = TopicFeed(spark, folder)
    placed = attach_batches(feed.landed, feed.batch_log)
    ids = sorted(r.batch_id for r in feed.batch_log.select("batch_id").distinct().collect())
    cuts = [ids[len(ids) // 3], ids[2 * len(ids) // 3]]
    source = str(tmp_path / "source")
    envelope = [f.name for f in ENVELOPE.fields]
    for lo, hi in [(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]:
        part = placed
        if lo is not None:
            part = part.where(F.col("batch_id") >= lo)
        if hi is not None:
            part = part.where(F.col("batch_id") < hi)
        part.select(*envelope).coalesce(1).write.mode("append").parquet(source)
    job = IngestJob(spark, feed.spec, str(tmp_path / "job"),
                    spark.read.parquet(f"{folder}/airport_lookup.parquet"), batch_log=feed.batch_log, keep_versions=2)
    q = job.start(topic_stream(spark, source, max_files_per_trigger=1))
    q.awaitTermination()
    assert q.exception() is None
    assert len(job.gauge_store.versions()) <= 2 and job.gauge_store.latest() == 2
    same(job.table(), ingest.ingest_topic_batch(spark, folder))
    same(job.gauge(), ingest.refresh_country_gauge_batch(spark, folder))
    assert job.audit().select("batch_id").distinct().count() == \
        timings.stage_counts(spark, folder).where("messages > 0").count()


def test_result_does_not_depend_on_how_files_arrive(spark, folder, tmp_path):
    """Messages are dealt to files at random, one file per trigger, and each file repeats some
    messages of the others."""
    from tarmac.sources.topic import topic_stream
    feed = TopicFeed(spark, folder)
    landed = feed.landed.select(*[f.name for f in ENVELOPE.fields])
    copies = landed.where(F.hash("offset") % 10 == 0)
    source = str(tmp_path / "source")
    for part in range(4):
        own = landed.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(4)) == part)
        own.unionByName(copies).coalesce(1).write.mode("append").parquet(source)
    job = IngestJob(spark, feed.spec, str(tmp_path / "job"), spark.read.parquet(f"{folder}/airport_lookup.parquet"),
                    batch_log=feed.batch_log)
    q = job.start(topic_stream(spark, source, max_files_per_trigger=1))
    q.awaitTermination()
    assert q.exception() is None and job.table_store.lists.versions() == [0, 1, 2, 3]
    same(job.table(), ingest.ingest_topic_batch(spark, folder))
    same(job.gauge(), reports.gauge_counts(job.table()))
    same(job.quarantine().select("partition", "offset", "payload", "errors"), records.reject_report(spark, folder))
    counted = ["batch_id", "messages", "parsed", "valid", "rejected", "airports_written"]
    same(job.audit().select(*counted), timings.stage_counts(spark, folder).where("messages > 0").select(*counted))
    batches = spark.read.parquet(job.quarantine_path).select("batch_id").distinct().count()
    assert len(list((tmp_path / "job" / "quarantine").glob("batch_id=*"))) == batches > 1


def test_small_batch_rewrites_only_its_buckets(spark, folder, tmp_path):
    """Messages made up for the test change, add and move single airports."""
    feed = TopicFeed(spark, folder)
    start = spark.read.parquet(f"{folder}/airport_lookup.parquet")
    job = IngestJob(spark, feed.spec, str(tmp_path / "job"), start)
    job.process_batch(feed.landed, 0)

    def one(key, country, offset):
        wire = {n: "1" for n in feed.spec.wire_names} | {"Airport ID": str(key), "Country": country}
        return spark.createDataFrame([(bytearray(str(key).encode()), bytearray(json.dumps(wire).encode()), "airport_records", 0, offset, None, 0)], ENVELOPE)

    def files():
        return {f: f.stat().st_mtime_ns for f in (tmp_path / "job" / "table" / "data").rglob("*.parquet")}

    known, expected = job.table().first().airport_id, job.table().count()
    for epoch, (key, country, new) in enumerate([(known, "Elsewhere", 0), (987654321, "Elsewhere", 1), (987654321, "", 0)], start=1):
        before = files()
        job.process_batch(one(key, country, 10**9 + epoch), epoch)
        expected += new
        assert before.items() <= files().items() and len({f.parent.name for f in files().keys() - before.keys()}) == 1
        assert job.table().count() == expected and job.table().where(F.col("airport_id") == key).first().country == country
        same(job.gauge(), reports.gauge_counts(job.table()))
    assert job.gauge().where("country = 'Elsewhere'").first()["count"] == 1


def test_interrupted_write_is_never_read(spark, tmp_path):
    store = BucketedTable(spark, str(tmp_path / "t"), "k")
    row = lambda v: spark.createDataFrame([(7, v)], "k long, v string")
    store.start(0, spark.createDataFrame([(k, "a") for k in range(50)], "k long, v string"), 50)
    lists, store.lists.write = store.lists.write, lambda *_: (_ for _ in ()).throw(OSError("stopped"))
    with pytest.raises(OSError):
        store.update(1, row("b"), lambda old, new: old.where("k != 7").unionByName(new))
    assert store.latest() == 0 and store.read(0).where("v = 'b'").isEmpty() and store.read(0).count() == 50
    store.lists.write = lists
    store.update(1, row("c"), lambda old, new: old.where("k != 7").unionByName(new))
    assert store.read(1).count() == 50 and [r.k for r in store.read(1).where("v = 'c'").collect()] == [7]
