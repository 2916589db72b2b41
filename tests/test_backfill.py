import os

import model
import numpy as np
import pytest
from comparison import expect, rows

from tarmac.plans.backfill import backfill_topic_from_lookup
from tarmac.plans.ingest import rebuild_lookup_from_topic_batch


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_backfill_makes_the_topic_complete(spark, data_root, tmp_path, name):
    tables = f"{data_root}/{name}"
    rebuilt, want, refused = model.ingest(tables, start_empty=True), [], 0
    for airport, row in model.lookup(tables).items():
        if airport in rebuilt:
            continue
        if model.rules_ok(row) and model.widths_ok(row) and abs(airport) < 2**31:
            single = {c: float(np.float32(row[c])) for c in ("latitude", "longitude")}
            want.append((str(airport).encode(), *[(row | single)[c] for c in model.COLS]))
        else:
            refused += 1
    out = tmp_path / "out"
    got = backfill_topic_from_lookup(spark, tables, str(out))
    assert rows(got, ["key", *model.COLS]) == expect(want) and want
    assert spark.read.parquet(str(out / "unpublished")).count() == refused

    # The topic goes on without gaps, and with the new messages nothing is missing any more.
    landed = spark.read.parquet(f"{tables}/topic_messages.parquet")
    new = spark.read.parquet(str(out / "messages"))
    ends = {r[0]: r[1] for r in landed.groupBy("partition").agg({"offset": "max"}).collect()}
    for partition in {r.partition for r in new.collect()}:
        offsets = sorted(r.offset for r in new.where(new.partition == partition).collect())
        first = ends.get(partition, -1) + 1
        assert offsets == list(range(first, first + len(offsets)))
    longer = tmp_path / "tables"
    longer.mkdir()
    for table in ("batch_offsets", "airport_lookup", "field_rules"):
        os.symlink(f"{tables}/{table}.parquet", longer / f"{table}.parquet")
    landed.unionByName(new).write.parquet(str(longer / "topic_messages.parquet"))
    assert {r.airport_id for r in rebuild_lookup_from_topic_batch(spark, str(longer)).collect()} == rebuilt.keys() | {int(w[0]) for w in want}
    assert backfill_topic_from_lookup(spark, str(longer), str(tmp_path / "again")).isEmpty()
