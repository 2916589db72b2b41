"""An ingest that stopped goes on from its last committed batch."""

import pytest
from comparison import rows
from pyspark.sql import functions as F

from tarmac.plans.ingest import ingest_topic_batch
from tarmac.sources.topic import ENVELOPE, topic_stream
from tarmac.streaming import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resume_equals_uninterrupted_ingest(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert rows(jobs.resume_ingest_after_stop(spark, tables)) == rows(ingest_topic_batch(spark, tables))


def test_resume_keeps_what_the_stopped_run_wrote(spark, odd, tmp_path):
    log = spark.read.parquet(f"{odd}/batch_offsets.parquet")
    last = log.where("committed_at is not null").agg(F.max("batch_id")).first()[0]
    root = str(tmp_path / "job")
    stopped = jobs.ingest_job(spark, odd, root)
    stopped.process_batch(jobs.logged_messages(spark, odd, f"batch_id <= {last}"), last)
    # The run stops after the table write of the next batch, before its other outputs.
    in_flight = stopped.checked(jobs.logged_messages(spark, odd, f"batch_id = {last + 1}"), last + 1)
    stopped.write_table(in_flight, last + 1)
    written = {p: p.stat().st_mtime_ns for p in (tmp_path / "job" / "table").rglob("*.parquet")}
    assert rows(jobs.resume_ingest_after_stop(spark, odd, root)) == rows(ingest_topic_batch(spark, odd))
    again = {p: p.stat().st_mtime_ns for p in (tmp_path / "job" / "table").rglob("*.parquet")}
    assert written.items() <= again.items()
    audited = {p.name for p in (tmp_path / "job" / "audit").iterdir() if p.is_dir()}
    assert {f"epoch={last}", f"epoch={last + 1}"} <= audited


def test_restart_from_the_streams_own_checkpoint(spark, odd, tmp_path):
    """The topic arrives as files, one per micro-batch; the stream is stopped after two of them and a new
    job goes on in the same folder."""
    landed = spark.read.parquet(f"{odd}/topic_messages.parquet")
    source, root = str(tmp_path / "source"), str(tmp_path / "job")

    def arrive(parts):
        for part in parts:
            (landed.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(3)) == part).select(*ENVELOPE.names)
             .coalesce(1).write.mode("append").parquet(source))

    def go_on(folder):
        job = jobs.ingest_job(spark, odd, folder)
        query = job.start(topic_stream(spark, source, max_files_per_trigger=1))
        query.awaitTermination()
        assert query.exception() is None
        return job

    arrive([0, 1])
    go_on(root)
    arrive([2])
    resumed, whole = go_on(root), go_on(str(tmp_path / "whole"))
    attempts = sorted((r.batch_id, r.attempt) for r in resumed.timings().where("metric = 'batch_seconds'").collect())
    assert attempts == [(0, 1), (1, 1), (2, 1)]      # nothing that was committed is processed again
    assert rows(resumed.table()) == rows(whole.table()) == rows(ingest_topic_batch(spark, odd))
    for output in ("quarantine", "audit", "gauge"):
        assert rows(getattr(resumed, output)()) == rows(getattr(whole, output)())
