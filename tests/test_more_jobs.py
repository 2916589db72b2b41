"""More jobs against the brute-force model or direct recounts of the tables."""

import json
import math

import model
import pyarrow.parquet as pq
import pytest
from comparison import expect, rows

from tarmac.plans import files, ingest, records, sketches, timings, topic


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def typed(folder):
    return [model.typed(m) for m in model.messages(folder)]


def test_stage_counts_and_batches_without_writes(spark, folder, typed):
    landed = pq.read_table(f"{folder}/topic_messages.parquet").to_pylist()
    msgs = {(m["topic"], m["partition"], m["offset"]): m["batch_id"] for m in model.messages(folder)}
    log = {r["batch_id"] for r in pq.read_table(f"{folder}/batch_offsets.parquet").to_pylist()}
    stats = {b: [0, 0, 0, 0, set()] for b in log}
    for r in landed:
        b = msgs[(r["topic"], r["partition"], r["offset"])]
        if b in stats:
            stats[b][0] += 1
    for r in typed:
        s = stats.get(r["batch_id"])
        if s is None:
            continue
        s[1] += 1
        s[2] += r["parsed"]
        if model.rules_ok(r) and model.widths_ok(r):
            s[3] += 1
            s[4].add(r["airport_id"])
    want = [(b, s[0], s[1], s[2], s[3], s[1] - s[3], len(s[4])) for b, s in stats.items()]
    assert rows(timings.stage_counts(spark, folder)) == expect(want)
    assert rows(timings.batches_without_writes(spark, folder)) == expect(
        [(b, s[1]) for b, s in stats.items() if s[3] == 0])


def test_key_value_mismatch(spark, folder):
    want = []
    for m in model.messages(folder):
        obj = model.decode(m["value"])
        if obj is None:
            continue
        present = "Airport ID" in obj
        id_text = model.field_text(obj.get("Airport ID"))
        expected = "unknown" if not present else ("None" if id_text is None else id_text)
        key = None if m["key"] is None else m["key"].decode("utf-8", "replace")
        if key is None or key != expected:
            want.append((m["partition"], m["offset"], key, id_text))
    assert rows(records.key_value_mismatch(spark, folder)) == expect(want)


def test_json_key_census(spark, folder):
    census = {n: [0, 0, 0, 0] for n in model.WIRE}
    unknown = {}
    for m in model.messages(folder):
        obj = model.decode(m["value"])
        if obj is None:
            continue
        for n in model.WIRE:
            if n not in obj:
                census[n][0] += 1
            elif obj[n] is None:
                census[n][1] += 1
            elif obj[n] == "":
                census[n][2] += 1
            elif obj[n] == "\\N":
                census[n][3] += 1
        for k in set(obj) - set(model.WIRE):
            unknown[k] = unknown.get(k, 0) + 1
    assert rows(topic.field_null_census(spark, folder)) == expect([(n, *c) for n, c in census.items()])
    assert rows(topic.unknown_json_keys(spark, folder)) == expect(list(unknown.items()))


def test_lookup_changes_moves_and_orphans(spark, folder, typed):
    before = model.lookup(folder)
    after = model.ingest(folder)
    change, moves = [], {}
    for k, r in after.items():
        if k not in before:
            change.append((k, "inserted"))
            continue
        b = before[k]
        same = all(model.same_float(b[c], r[c]) if c in ("latitude", "longitude") else b[c] == r[c]
                   for c in model.TABLE if c != "airport_id")
        change.append((k, "unchanged" if same else "updated"))
        if b["country"] != r["country"]:
            moves[(b["country"], r["country"])] = moves.get((b["country"], r["country"]), 0) + 1
    assert rows(ingest.lookup_changes(spark, folder)) == expect(change)
    assert rows(ingest.country_moves(spark, folder)) == expect([(o, n, c) for (o, n), c in moves.items()])
    named = {r["airport_id"] for r in typed if model.rules_ok(r) and model.widths_ok(r)}
    assert rows(ingest.lookup_keys_without_messages(spark, folder)) == expect(
        [(k,) for k in before if k not in named])


def test_sketches_within_bounds(spark, folder, typed):
    ids = [r["airport_id"] for r in typed if r["airport_id"] is not None]
    n = len(ids)
    counts = {}
    for k in ids:
        counts[k] = counts.get(k, 0) + 1
    heavy = {r.airport_id: r.messages for r in sketches.approx_heavy_airports(spark, folder).collect()}
    for k, c in counts.items():
        if c > 0.01 * n:
            assert k in heavy
        if c <= 0.005 * n:
            assert k not in heavy
    for k, c in heavy.items():
        assert counts[k] <= c <= counts[k] + 0.001 * n
    per_country = {}
    for r in typed:
        if model.rules_ok(r) and model.widths_ok(r):
            per_country.setdefault(r["country"], set()).add(r["airport_id"])
    got = {r.country: r.airports for r in sketches.approx_distinct_airports_per_country(spark, folder).collect()}
    assert set(got) == set(per_country)
    for c, s in per_country.items():
        assert abs(got[c] - len(s)) <= 0.05 * len(s)
    keys = {}
    for m in model.messages(folder):
        if m["key"] is not None:
            keys.setdefault(m["partition"], []).append(m["key"])
    got = {r.partition: (r.keys, r.messages) for r in topic.approx_distinct_keys(spark, folder).collect()}
    for p, ks in keys.items():
        assert got[p][1] == len(ks) and abs(got[p][0] - len(set(ks))) <= 0.05 * len(set(ks))


def test_duration_quantiles_rank_error(spark, folder):
    readings = {}
    for r in {tuple(sorted(x.items())) for x in pq.read_table(f"{folder}/batch_timings.parquet").to_pylist()}:
        d = dict(r)
        if d["seconds"] is not None:
            readings.setdefault(d["metric"], []).append(d["seconds"])
    for r in timings.approx_duration_quantiles(spark, folder).collect():
        xs = sorted(readings[r.metric])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * len(xs))


def test_publish_cap_and_direct_load(spark, folder):
    recs = files.landing.landed_records(spark.read.parquet(f"{folder}/landing_files.parquet")).collect()
    order = sorted(recs, key=lambda r: (r.path, r.member is not None, r.member or "", r.row_no))
    pub = files.publish_landing_files(spark, folder, cap=5)
    assert rows(pub, ["path", "member", "row_no"]) == expect(
        [(r.path, r.member, r.row_no) for r in order[:5]])
    # Direct load: the last valid record per key in file order wins.
    table = model.lookup(folder)
    for r in order:
        texts = {h: (r.fields[i] if i < len(r.fields) else None) for i, h in enumerate(r.header)}
        obj = json.dumps(texts)
        rec = model.typed({"value": obj.encode(), "partition": 0, "offset": 0, "batch_id": 0})
        if model.rules_ok(rec) and model.widths_ok(rec):
            table[rec["airport_id"]] = model.table_row(rec)
    got = files.load_files_to_lookup(spark, folder)
    assert rows(got) == expect([tuple(v[c] for c in model.TABLE) for v in table.values()])
