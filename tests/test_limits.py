"""Inputs beyond the usual sizes and shapes (all rows made up for the test)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tarmac.plans.files import file_messages
from tarmac.sources import landing
from tarmac.sources.tables import read_spec, read_table
from tarmac.sources.topic import attach_batches, topic_stream
from tarmac.streaming.ingest import IngestJob


def _files(spark, items):
    rows = [(p, dt.datetime(2026, 3, 1), len(c), bytearray(c)) for p, c in items]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


def test_one_huge_offset_range_among_short_ones(spark):
    ranges = [(i, "t", 0, i * 10, i * 10 + 10) for i in range(200)] + [(200, "t", 0, 2000, 3_000_000_000)]
    log = spark.createDataFrame(ranges, "batch_id long, topic string, partition int, start_offset long, end_offset long")
    offsets = [0, 9, 10, 1999, 2000, 2_999_999_999, 3_000_000_000]
    messages = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    got = {r.offset: r.batch_id for r in attach_batches(messages, log).collect()}
    assert got == dict(zip(offsets, [0, 0, 1, 199, 200, 200, None]))
    assert attach_batches(messages, log, how="inner").count() == 6


def test_long_fields_and_damaged_archives(spark):
    files = _files(spark, [("a.csv", b"k,v\n1," + b"x" * 200_000 + b"\n"), ("b.zip", b"PK\x03\x04 damaged")])
    assert [len(r.fields[1]) for r in landing.landed_records(files).collect()] == [200_000]
    assert {r.path: r.kind for r in landing.landed_inventory(files).collect()} == {"a.csv": "csv", "b.zip": "unreadable"}


def test_the_last_of_equal_header_names_counts(spark, sf001):
    records = landing.landed_records(_files(spark, [("a.csv", b"Airport ID,,Name,,Name\n7,a,b,c,d\n")]))
    value = file_messages(records, read_spec(spark, sf001)).first().value
    assert json.loads(bytes(value)) == {"Airport ID": "7", "": "c", "Name": "d"}


def test_messages_beyond_the_batch_log_are_ingested(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "batch_offsets").where("batch_id < 3")
    job = IngestJob(spark, read_spec(spark, sf001), str(tmp_path / "job"), read_table(spark, sf001, "airport_lookup"), log)
    topic = read_table(spark, sf001, "topic_messages")
    topic.write.parquet(str(tmp_path / "topic"))
    job.run(topic_stream(spark, str(tmp_path / "topic")))
    assert job.audit().agg(F.sum("landed")).first()[0] == topic.count()
