"""Lookup-table reports on a small made-up table with odd values."""

import pytest
from comparison import expect, rows

from tarmac.plans import lookup
from tarmac.sources.topic import attach_batches

SCHEMA = ("airport_id bigint, name string, city string, country string, iata string, icao string, "
          "latitude double, longitude double, altitude int, timezone string, dst string, "
          "database_timezone_type string, source string")


def t(k, country, iata="AAA"):
    return (k, "n", "c", country, iata, "IIII", 1.0, 2.0, 1, "1", "E", None, "s")


@pytest.fixture
def folder(spark, tmp_path):
    data = [t(1, "Norland"), t(2, " norland "), t(3, "NORLAND"), t(4, None, None), t(5, ""),
            t(6, "Unknown", "\\N"), t(7, "Sudria", "XYZ"), t(8, "Sudria", "XYZ"), t(9, " ", ""),
            t(10, "Ärland", "xyz"), t(11, "ärland", "")]
    spark.createDataFrame(data, SCHEMA).write.parquet(str(tmp_path / "airport_lookup.parquet"))
    return str(tmp_path)


def test_counts_ranks_and_labels(spark, folder):
    assert rows(lookup.count_by_country(spark, folder)) == expect(
        [("Norland", 1), (" norland ", 1), ("NORLAND", 1), (None, 1), ("", 1), ("Unknown", 1),
         ("Sudria", 2), (" ", 1), ("Ärland", 1), ("ärland", 1)])
    ranked = [tuple(r) for r in lookup.rank_countries(spark, folder).orderBy("rank").collect()]
    assert ranked[0] == (1, "Sudria", 2)
    assert [r[1] for r in ranked[1:]] == ["", " ", " norland ", "NORLAND", "Norland", "Unknown",
                                          "Ärland", "ärland", None]
    assert rows(lookup.country_gauge(spark, folder)) == expect(
        [("Norland", 1), (" norland ", 1), ("NORLAND", 1), ("Unknown", 3), ("Sudria", 2), (" ", 1),
         ("Ärland", 1), ("ärland", 1)])
    assert len(lookup.report_top_countries(spark, folder, top_n=3).collect()) == 3
    assert len(lookup.report_top_countries(spark, folder, top_n=0).collect()) == 10
    with pytest.raises(ValueError):
        lookup.report_top_countries(spark, folder, top_n=-1)


def test_variants_and_duplicate_codes(spark, folder):
    assert rows(lookup.country_spelling_variants(spark, folder)) == expect(
        [("", 2, 2), ("norland", 3, 3), ("ärland", 2, 2)])
    assert rows(lookup.duplicate_codes(spark, folder)) == expect([("AAA", 4), ("XYZ", 2)])


def test_range_join_with_mixed_range_sizes(spark):
    # A huge range next to many tiny and empty ones, made up for the test.
    log = [(0, "t", 0, 0, 100000)] + [(b, "t", 0, 100000 + (b - 1) * 3, 100000 + b * 3) for b in range(1, 200)] \
        + [(500, "t", 0, 200000, 200000)]
    logdf = spark.createDataFrame(log, "batch_id bigint, topic string, partition int, start_offset bigint, end_offset bigint")
    offsets = [0, 5, 99999, 100000, 100002, 100003, 100596, 100597, 300000]
    msgs = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset bigint")
    got = {r.offset: r.batch_id for r in attach_batches(msgs, logdf).collect()}
    assert got == {0: 0, 5: 0, 99999: 0, 100000: 1, 100002: 1, 100003: 2, 100596: 199, 100597: None,
                   300000: None}
