"""Landed-file jobs on small hand-built files (all rows made up for the test)."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tarmac.plans import files
from tarmac.sources import landing

HEADER = ("Airport ID,Name,City,Country,IATA,ICAO,Latitude,Longitude,Altitude,Timezone,DST,"
          "Database Timezone,Type,Source")
EDGE = ('k,a,b\n1,,""\n2,"x ""q"" y","p,q"\n3,\\N,"l1\nl2"\n4,short\n5,a,,extra\n\n6, sp ,z\n7,\n')


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def _files(spark, items):
    now = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(p, now, len(c), bytearray(c)) for p, c in items],
                                 "path string, modificationTime timestamp, length bigint, content binary")


def test_csv_edge_rules(spark):
    recs = landing.landed_records(_files(spark, [("file:/a.csv", EDGE.encode())])).collect()
    got = [(r.row_no, r.fields) for r in recs]
    assert got == [(1, ["1", "", ""]), (2, ["2", 'x "q" y', "p,q"]), (3, ["3", "\\N", "l1\nl2"]),
                   (4, ["4", "short"]), (5, ["5", "a", "", "extra"]), (6, ["6", " sp ", "z"]),
                   (7, ["7", ""])]
    assert all(r.header == ["k", "a", "b"] and r.member is None for r in recs)


def test_kinds_members_and_inventory(spark):
    csv_a = (HEADER + "\n1,Alder Field,Alder,Norland,ALD,NALD,-6.08,145.25,120,1,E,Zone/A,airport,survey\n").encode()
    bom_crlf = ("﻿" + HEADER + "\r\n2,Pelder,Breyar,Norland,PEL,NPEL,1.5,2.5,10,2,E,Zone/B,airport,import\r\n").encode()
    archive = _zip([("data/b.csv", csv_a), ("readme.txt", b"not a table\n"), ("A.CSV", EDGE.encode())])
    items = [("file:/1.csv", csv_a), ("file:/2.zip", bom_crlf), ("file:/3.zip", archive),
             ("file:/4.csv", b""), ("file:/5.csv", (HEADER + "\n").encode())]
    df = _files(spark, items)
    inv = {r.path: (r.kind, r.csv_members, r.records, r.malformed)
           for r in landing.landed_inventory(df).collect()}
    assert inv == {"file:/1.csv": ("csv", 1, 1, 0), "file:/2.zip": ("csv", 1, 1, 0),
                   "file:/3.zip": ("zip", 2, 8, 3), "file:/4.csv": ("empty", 0, 0, 0),
                   "file:/5.csv": ("csv", 1, 0, 0)}
    recs = landing.landed_records(df)
    plain = recs.where(F.col("member").isNull()).select("path", "row_no", F.col("fields")[0].alias("id"))
    assert sorted(map(tuple, plain.collect())) == [("file:/1.csv", 1, "1"), ("file:/2.zip", 1, "2")]
    members = sorted({(r.path, r.member) for r in recs.where(F.col("member").isNotNull()).collect()})
    assert members == [("file:/3.zip", "A.CSV"), ("file:/3.zip", "data/b.csv")]
    bad = landing.landed_records(df).where(F.size("fields") != F.size("header"))
    assert sorted((r.member, r.row_no, len(r.fields)) for r in bad.collect()) == [
        ("A.CSV", 4, 2), ("A.CSV", 5, 4), ("A.CSV", 7, 2)]


def test_file_messages_keys_and_values(spark):
    import json
    csv_a = (HEADER + "\n1,Alder,,Norland\n,Nameless,X,Y,A,B,1,2,3,4,5,6,7,8\n").encode()
    recs = landing.landed_records(_files(spark, [("file:/1.csv", csv_a)]))
    spec = __import__("tarmac.spec", fromlist=["RecordSpec"]).RecordSpec.airports()
    out = {r.row_no: (bytes(r.key).decode(), json.loads(bytes(r.value)))
           for r in files.file_messages(recs, spec).collect()}
    assert out[1][0] == "1" and out[1][1]["City"] == "" and out[1][1]["IATA"] is None
    assert out[2][0] == "" and out[2][1]["Name"] == "Nameless"
    assert set(out[1][1]) == set(HEADER.split(","))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_tables_round_trip(spark, data_root, scale):
    """Published values decode back to the scanned texts, record for record."""
    import json
    folder = f"{data_root}/{scale}"
    spec = __import__("tarmac.spec", fromlist=["RecordSpec"]).RecordSpec.airports()
    recs = landing.landed_records(spark.read.parquet(f"{folder}/landing_files.parquet"))
    msgs = files.file_messages(recs, spec).collect()
    texts = {(r.path, r.member, r.row_no): r for r in recs.collect()}
    assert len(msgs) == len(texts)
    for m in msgs:
        r = texts[(m.path, m.member, m.row_no)]
        value = json.loads(bytes(m.value))
        for i, name in enumerate(r.header):
            assert value[name] == (r.fields[i] if i < len(r.fields) else None)


def test_publish_counts_and_topic_columns(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    out = str(tmp_path / "pub")
    pub = files.publish_landing_files(spark, folder, out_dir=out, cap=100)
    assert pub.count() == 100
    c = spark.read.parquet(f"{out}/counts").first()
    total = landing.landed_records(spark.read.parquet(f"{folder}/landing_files.parquet")).count()
    assert (c.read, c.capped, c.sent) == (total, 100, 100)
    sent = spark.read.parquet(f"{out}/messages")
    assert {"key", "value", "topic", "partition", "offset", "timestamp", "timestampType"} <= set(sent.columns)
    assert sent.select("topic", "partition", "offset").distinct().count() == 100
    assert sent.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").isEmpty()


def test_a_second_publish_continues_the_offsets(spark, sf001, tmp_path):
    files.publish_landing_files(spark, sf001, str(tmp_path / "first"), cap=300)
    first = spark.read.parquet(str(tmp_path / "first" / "messages"))
    files.publish_landing_files(spark, sf001, str(tmp_path / "second"), cap=200, landed=first)
    both = first.unionByName(spark.read.parquet(str(tmp_path / "second" / "messages"))).collect()
    assert len(both) == 500
    for partition in {r.partition for r in both}:
        offsets = [r.offset for r in both if r.partition == partition]
        assert sorted(offsets) == list(range(len(offsets)))
