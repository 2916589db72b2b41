from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
import model
from comparison import expect, rows

from tarmac.plans.producers import (DAY, apply_corrections, consensus_airports, match_records_without_id,
                                    withdraw_producer_run)

VALUES = [c for c in model.TABLE if c != "airport_id"]


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture
def messages(tables):
    return [(m, model.typed(m)) for m in model.messages(tables)]


def writable(rec):
    return model.rules_ok(rec) and model.widths_ok(rec)


def same(a, b):
    return a == b or a != a and b != b


@pytest.mark.parametrize("whole", [False, True])
def test_withdrawn_run_leaves_the_table_as_without_it(spark, tables, messages, tmp_path, whole):
    times = [m["timestamp"] for m, _ in messages]
    period = (min(times), max(times) + timedelta(seconds=1)) if whole else DAY
    current, target = model.lookup(tables), model.lookup(tables)
    for m, rec in messages:
        if writable(rec):
            current[rec["airport_id"]] = model.table_row(rec)
            stamp = m["timestamp"] if m["timestamp"].tzinfo else m["timestamp"].replace(tzinfo=timezone.utc)
            if not period[0] <= stamp < period[1]:
                target[rec["airport_id"]] = model.table_row(rec)
    want = [(k, "restore", *[target[k][c] for c in VALUES]) if k in target else (k, "delete", *[None] * len(VALUES))
            for k in current if k not in target or not all(same(current[k][c], target[k][c]) for c in VALUES)]
    got = withdraw_producer_run(spark, tables, period, str(tmp_path / "out"))
    assert rows(got, ["airport_id", "action", *VALUES]) == expect(want)
    assert want or not whole
    corrected = spark.read.parquet(str(tmp_path / "out" / "airport_lookup"))
    everything = expect([(k, *[r[c] for c in VALUES]) for k, r in target.items()])
    assert rows(corrected, model.TABLE) == everything
    assert rows(apply_corrections(corrected, got, "airport_id"), model.TABLE) == everything


def test_period_without_messages_gives_no_corrections(spark, tables, tmp_path):
    long_ago = (datetime(1990, 1, 1, tzinfo=timezone.utc), datetime(1990, 1, 2, tzinfo=timezone.utc))
    assert withdraw_producer_run(spark, tables, long_ago, str(tmp_path / "out")).isEmpty()


def test_consensus_equals_counted_votes(spark, tables, messages):
    versions = defaultdict(list)
    for _, rec in messages:
        if writable(rec):
            versions[rec["airport_id"]].append(model.table_row(rec))
    columns, want = [c for c in model.COLS if c != "airport_id"], []
    for airport, records in versions.items():
        won = {}
        for ballot in [[c] for c in columns if c not in ("latitude", "longitude")] + [["latitude", "longitude"]]:
            cast = [tuple("NaN" if r[c] != r[c] else r[c] for c in ballot) for r in records]
            votes = Counter(cast)
            last = {v: i for i, v in enumerate(cast)}
            won |= zip(ballot, max(votes, key=lambda v: (votes[v], last[v])))
        final = {c: "NaN" if v != v else v for c, v in records[-1].items()}
        want.append((airport, *[won[c] for c in columns], len(records), [c for c in columns if won[c] != final[c]]))
    assert rows(consensus_airports(spark, tables), ["airport_id", *columns, "records", "outvoted"]) == expect(want)


def test_records_without_id_find_their_airport(spark, tables, messages):
    def comparable(row):
        texts = [(row[c] or "").strip().lower() for c in ("icao", "city")]
        return None if {"", "\\n"} & set(texts) else tuple(texts)

    airports = defaultdict(list)
    for k, r in model.ingest(tables).items():
        airports[comparable(r)].append(k)
    airports.pop(None, None)
    want = []
    for _, rec in messages:
        if rec["parsed"] and rec["airport_id"] is None:
            found = airports.get(comparable(rec), [])
            want.append((rec["partition"], rec["offset"], len(found), found[0] if len(found) == 1 else None))
    assert rows(match_records_without_id(spark, tables)) == expect(want)
