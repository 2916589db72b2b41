"""Per-batch country history against a batch-by-batch replay of the model."""

import model
import pytest
from comparison import expect, rows

from tarmac.plans import history


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_country_count_changes(spark, folder):
    hist = model.history(folder)
    before = {}
    for row in model.lookup(folder).values():
        before[row["country"]] = before.get(row["country"], 0) + 1
    want = []
    for b, counts in hist:
        for c in set(before) | set(counts):
            d = counts.get(c, 0) - before.get(c, 0)
            if d:
                want.append((b, c, d, counts.get(c, 0)))
        before = counts
    assert rows(history.country_count_changes(spark, folder)) == expect(want)


def test_country_ranking_history(spark, folder):
    want = []
    for b, counts in model.history(folder):
        want += [(b,) + t for t in model.rank(counts, 20)]
    assert rows(history.country_ranking_history(spark, folder)) == expect(want)


def test_airport_country_flapping(spark, folder):
    seq = {k: [r["country"]] for k, r in model.lookup(folder).items()}
    recs = [model.typed(m) for m in model.messages(folder)]
    last = {}
    for r in recs:
        if model.rules_ok(r) and model.widths_ok(r):
            last[(r["batch_id"], r["airport_id"])] = model.table_row(r)["country"]
    for (b, k), c in sorted(last.items(), key=lambda kv: kv[0][0]):
        s = seq.setdefault(k, [])
        if not s or s[-1] != c:
            s.append(c)
    want = [(k, sum(1 for i in range(2, len(s)) if s[i] == s[i - 2])) for k, s in seq.items()]
    got = rows(history.airport_country_flapping(spark, folder))
    assert got == expect([w for w in want if w[1] > 0])
    assert got                                   # the tables do hold flapping airports
