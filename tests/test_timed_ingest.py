"""Readings that the ingest takes of itself, and rows that late arrivals left stale."""

import model
import pytest

from tarmac.plans import records
from tarmac.streaming import jobs


def writable(tables):
    """Messages in order with their typed records, those that may be written."""
    found = [(m, model.typed(m)) for m in model.messages(tables)]
    return [(m, r) for m, r in found if model.rules_ok(r) and model.widths_ok(r)]


def test_every_attempt_is_timed(spark, odd, tmp_path):
    job = jobs.ingest_job(spark, odd, str(tmp_path / "job"))
    batch = spark.read.parquet(f"{odd}/topic_messages.parquet")
    update, job.upsert = job.upsert, lambda *_: (_ for _ in ()).throw(OSError("the disk is full"))
    with pytest.raises(OSError):
        job.process_batch(batch, 0)
    job.upsert = update
    job.process_batch(batch, 0)
    job.process_batch(batch, 0)   # replayed: the table is complete and not written again
    got = sorted((r.attempt, r.metric, r.outcome) for r in job.timings().collect())
    assert got == [(1, "batch_seconds", "error"), (1, "upsert_seconds", "error"), (2, "batch_seconds", "ok"), (2, "upsert_seconds", "ok"), (3, "batch_seconds", "ok")]
    timed = {(r.metric, r.outcome): r for r in job.timed_records().collect()}
    messages, written = len(list(model.messages(odd))), len(writable(odd))
    assert {k: (r.records, r.readings) for k, r in timed.items()} == {
        ("batch_seconds", "error"): (messages, 1), ("batch_seconds", "ok"): (messages, 2),
        ("upsert_seconds", "error"): (written, 1), ("upsert_seconds", "ok"): (written, 1)}
    assert 0 < timed["upsert_seconds", "ok"].seconds < timed["batch_seconds", "ok"].seconds


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stale_rows(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    stamps = {(r.partition, r.offset): r.timestamp for r in spark.read.parquet(f"{tables}/topic_messages.parquet").select("partition", "offset", "timestamp").collect()}
    by_key = {}
    for m, r in writable(tables):
        at = stamps[m["partition"], m["offset"]]
        by_key.setdefault(r["airport_id"], []).append(((m["batch_id"], m["partition"], m["offset"]), at, model.table_row(r)))
    want = {}
    for key, found in by_key.items():
        last, newest = max(found, key=lambda f: f[0]), max(found, key=lambda f: (f[1], f[0]))
        same = lambda a, b: model.same_float(a, b) if isinstance(a, float) else a == b
        differing = [c for c in model.TABLE if c not in ("airport_id", "database_timezone_type") and not same(last[2][c], newest[2][c])]
        if newest[1] > last[1] and differing:
            want[key] = (last[1], newest[1], differing)
    got = {r.airport_id: (r.written_at, r.newest_at, r.differing) for r in records.stale_lookup_rows(spark, tables).collect()}
    assert got == want and want
