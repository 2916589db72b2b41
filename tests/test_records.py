"""Record jobs against the brute-force model, on the scaled tables and on the odd copy."""

import math

import model
import pytest
from comparison import expect, rows

from tarmac.plans import ingest, records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_typed_records(spark, folder):
    want = [model.typed(m) for m in model.messages(folder)]
    cols = ["partition", "offset", "batch_id"] + model.COLS
    assert rows(records.typed_records(spark, folder), cols) == expect([[r[c] for c in cols] for r in want])


def test_validate_and_reject_cover_every_message(spark, folder):
    want = [model.typed(m) for m in model.messages(folder)]
    valid = records.validate_records(spark, folder)
    assert rows(valid, ["partition", "offset"]) == expect(
        [(r["partition"], r["offset"]) for r in want if model.rules_ok(r)])
    rej = records.reject_report(spark, folder)
    got = {(r.partition, r.offset): [(e.field, e.rule) for e in r.errors] for r in rej.collect()}
    exp = {(r["partition"], r["offset"]): model.failures(r) for r in want
           if not (model.rules_ok(r) and model.widths_ok(r))}
    assert got == exp
    assert valid.count() + rej.count() - records.width_violations(spark, folder)\
        .select("partition", "offset").distinct().count() == len(want)


def _table(rows_):
    out = []
    for r in rows_:
        out.append(tuple(r[c] for c in model.TABLE))
    return expect(out)


@pytest.mark.parametrize("atomic,empty", [(False, False), (True, False), (False, True)])
def test_ingest_matches_batch_by_batch_model(spark, folder, atomic, empty):
    want = model.ingest(folder, atomic=atomic, start_empty=empty)
    if atomic:
        got = ingest.ingest_topic_atomic_batches(spark, folder)
    elif empty:
        got = ingest.rebuild_lookup_from_topic_batch(spark, folder)
    else:
        got = ingest.ingest_topic_batch(spark, folder)
    assert got.columns == model.TABLE
    assert rows(got) == _table(want.values())


def test_top_countries_after_ingest(spark, folder):
    table = model.ingest(folder)
    counts = {}
    for r in table.values():
        counts[r["country"]] = counts.get(r["country"], 0) + 1
    got = rows(ingest.top_countries_after_ingest(spark, folder))
    assert got == expect(model.rank(counts, 20))


def test_latest_per_key(spark, folder):
    last = {}
    for r in (model.typed(m) for m in model.messages(folder)):
        if model.rules_ok(r) and model.widths_ok(r):
            last[(r["batch_id"], r["airport_id"])] = (r["partition"], r["offset"])
    got = rows(records.latest_per_batch_key(spark, folder))
    assert got == expect([(b, k, p, o) for (b, k), (p, o) in last.items()])


def test_key_statistics(spark, folder):
    recs = [model.typed(m) for m in model.messages(folder)]
    ids = [r for r in recs if r["airport_id"] is not None]
    counts, valid, texts, parts = {}, {}, {}, {}
    for r in ids:
        k = r["airport_id"]
        counts[k] = counts.get(k, 0) + 1
        ok = model.rules_ok(r) and model.widths_ok(r)
        valid[k] = valid.get(k, 0) + ok
        texts.setdefault(k, set()).add(r["w_airport_id"])
        if ok:
            parts.setdefault(k, set()).add(r["partition"])
    assert rows(records.key_version_counts(spark, folder)) == expect(
        [(k, counts[k], valid[k]) for k in counts])
    assert rows(records.key_text_aliases(spark, folder)) == expect(
        [(k, len(t), counts[k]) for k, t in texts.items() if len(t) > 1])
    assert rows(records.key_partition_spread(spark, folder)) == expect(
        [(k, len(p)) for k, p in parts.items() if len(p) > 1])
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert rows(records.hot_keys(spark, folder)) == expect(
        [(i + 1, k, n) for i, (k, n) in enumerate(top)])


def test_cast_failures(spark, folder):
    recs = [model.typed(m) for m in model.messages(folder)]
    want = []
    for c in ["airport_id", "latitude", "longitude", "altitude"]:
        bad = [r["w_" + c] for r in recs if r["w_" + c] is not None and r[c] is None]
        want.append((c, len(bad), len(set(bad))))
    assert rows(records.cast_failures_by_field(spark, folder)) == expect(want)


def test_coordinate_outliers(spark, folder):
    def off(v, b):
        return math.isnan(v) or v < -b or v > b
    want = [(r["partition"], r["offset"], r["airport_id"], r["latitude"], r["longitude"])
            for r in (model.typed(m) for m in model.messages(folder))
            if model.rules_ok(r) and (off(r["latitude"], 90) or off(r["longitude"], 180))]
    assert rows(records.coordinate_outliers(spark, folder)) == expect(want)


def test_single_json_parse_in_plan(spark, sf001):
    plan = ingest.ingest_topic_batch(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan

