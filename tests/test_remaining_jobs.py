"""Jobs not covered elsewhere, against the brute-force model or direct recounts."""

import model
import pyarrow.parquet as pq
import pytest
from comparison import expect, rows

from tarmac.__main__ import find_job
from tarmac.plans import files, records, timings, topic
from tarmac.sources import landing


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def typed(folder):
    return [model.typed(m) for m in model.messages(folder)]


def test_reject_reasons_and_width_violations(spark, folder, typed):
    reasons, wide = {}, []
    for r in typed:
        if not (model.rules_ok(r) and model.widths_ok(r)):
            for f in model.failures(r):
                reasons[f] = reasons.get(f, 0) + 1
        if model.rules_ok(r):
            for c, w in model.WIDTH.items():
                if not model.fits(r[c], w):
                    wide.append((r["partition"], r["offset"], c, w, len(r[c])))
    assert rows(records.reject_reasons_summary(spark, folder)) == expect(
        [(f, rule, n) for (f, rule), n in reasons.items()])
    assert rows(records.width_violations(spark, folder)) == expect(wide)


def test_upsert_cost_per_batch(spark, folder, typed):
    written = {}
    for r in typed:
        if model.rules_ok(r) and model.widths_ok(r):
            written.setdefault(r["batch_id"], set()).add(r["airport_id"])
    readings = {tuple(sorted(x.items())) for x in pq.read_table(f"{folder}/batch_timings.parquet").to_pylist()}
    best = {}
    for t in readings:
        d = dict(t)
        if d["metric"] == "upsert_seconds" and d["outcome"] == "ok":
            if d["batch_id"] not in best or d["attempt"] > best[d["batch_id"]][0]:
                best[d["batch_id"]] = (d["attempt"], d["seconds"])
    assert rows(timings.upsert_cost_per_batch(spark, folder)) == expect(
        [(b, len(written.get(b, ())), s) for b, (_, s) in best.items()])


def test_read_topic_messages(spark, folder):
    want = [(m["partition"], m["offset"], m["batch_id"],
             None if m["key"] is None else m["key"].decode("utf-8", "replace"),
             None if m["value"] is None else m["value"].decode("utf-8", "replace"))
            for m in model.messages(folder)]
    got = topic.read_topic_messages_batch(spark, folder)
    assert rows(got, ["partition", "offset", "batch_id", "key_text", "value_text"]) == expect(want)


def test_scan_and_expand_map_header_fields_in_order(spark, folder):
    recs = landing.landed_records(spark.read.parquet(f"{folder}/landing_files.parquet")).collect()
    cols = ["airport_id", "name", "city", "country", "iata", "icao", "latitude", "longitude", "altitude",
            "timezone", "dst", "database_timezone", "type", "source"]

    def texts(r):
        return [r.fields[i] if i < len(r.fields) else None for i in range(14)]
    plain = [(r.path, r.row_no, *texts(r)) for r in recs if r.member is None]
    zipped = [(r.path, r.member, r.row_no, *texts(r)) for r in recs if r.member is not None]
    assert rows(files.scan_csv_records(spark, folder), ["path", "row_no", *cols]) == expect(plain)
    assert rows(files.expand_archives(spark, folder), ["path", "member", "row_no", *cols]) == expect(zipped)
    bad = [(r.path, r.member, r.row_no, len(r.fields)) for r in recs if len(r.fields) != len(r.header)]
    assert rows(files.csv_row_quarantine(spark, folder)) == expect(bad)


def test_cli_finds_jobs():
    assert find_job("report_top_countries").__name__ == "report_top_countries"
    assert find_job("ingest_topic_to_lookup").__module__ == "tarmac.streaming.jobs"
    with pytest.raises(SystemExit):
        find_job("no_such_job")
