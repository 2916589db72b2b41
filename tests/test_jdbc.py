"""The SQL table sink on an in-process Derby database that only this test process sees.
All rows are made up for the test (finite coordinates: Derby has no NaN doubles)."""

import uuid

import pytest
from comparison import expect, rows

from tarmac.operators.upsert import upsert
from tarmac.sources.jdbc import JdbcLookupTable
from tarmac.spec import RecordSpec

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
SCHEMA = ("airport_id bigint, name string, city string, country string, iata string, icao string, "
          "latitude double, longitude double, altitude int, timezone string, dst string, "
          "database_timezone_type string, source string")


def row(k, name, country, lat=1.5):
    return (k, name, "C", country, "AAA", "BBBB", lat, 2.5, 10, "1", "E", None, "survey")


@pytest.fixture
def sql(spark, tmp_path_factory):
    # The embedded database writes its log where this property points, not into the cwd.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.getbasetemp() / "derby.log"))
    url = f"jdbc:derby:memory:lookup_{uuid.uuid4().hex};create=true"
    return JdbcLookupTable(spark, url, "airports_lookup", RecordSpec.airports(), DERBY)


def test_merge_batches_equal_upsert(spark, sql):
    start = spark.createDataFrame([row(1, "A", "Norland"), row(2, "B", "")], SCHEMA)
    sql.bootstrap(start)
    sql.bootstrap(start)                          # repeatable: nothing changes
    b1 = spark.createDataFrame([row(2, "B2", "Sudria"), row(3, "C", "Norland")], SCHEMA)
    b2 = spark.createDataFrame([row(3, "C3", "Unknown", -6.081689834594727)], SCHEMA)
    sql.merge(b1, 0)
    sql.merge(b2, 1)
    sql.merge(b2, 1)                              # a replayed batch changes nothing
    want = upsert(upsert(start, b1, "airport_id"), b2, "airport_id")
    assert rows(sql.read(partitions=2)) == rows(want)


def test_write_error_rolls_back_and_raises(spark, sql):
    start = spark.createDataFrame([row(1, "A", "Norland")], SCHEMA)
    sql.bootstrap(start)
    too_wide = spark.createDataFrame([row(1, "A", "Norland"), (2, "B", "C", "X", "WAYTOOLONGCODE", "BBBB",
                                      1.0, 2.0, 3, "1", "E", None, "s")], SCHEMA)
    with pytest.raises(Exception):
        sql.merge(too_wide, 5)
    assert rows(sql.read()) == expect([row(1, "A", "Norland")])
