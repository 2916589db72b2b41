"""Payload decoding on hand-built messages (all payloads made up for the test)."""

import json

from tarmac.operators import records as R
from tarmac.spec import RecordSpec

SPEC = RecordSpec.airports()
BASE = {"Airport ID": "1", "Name": "Alder Field", "City": "Alder", "Country": "Norland",
        "IATA": "ALD", "ICAO": "NALD", "Latitude": "-6.081689834590001", "Longitude": "145.25",
        "Altitude": "120", "Timezone": "1", "DST": "E", "Database Timezone": "Zone/A",
        "Type": "airport", "Source": "survey"}


def msg(i, payload):
    data = payload if isinstance(payload, (bytes, type(None))) else (
        payload if isinstance(payload, str) else json.dumps(payload)).encode()
    return (i, 0, i, None if data is None else bytearray(data))


def decoded(spark, payloads):
    df = spark.createDataFrame([msg(i, p) for i, p in enumerate(payloads)],
                               "batch_id bigint, partition int, offset bigint, value binary")
    checked = R.check(R.decode(df, SPEC), SPEC).withColumn("errors", R.errors(SPEC))
    return {r.offset: r for r in checked.collect()}


def test_number_literals_and_nulls(spark):
    raw = ('{"Airport ID": 8, "Name": "N", "City": null, "Country": "C", "IATA": "A", "ICAO": "B", '
           '"Latitude": 12.50, "Longitude": -1e2, "Altitude": 1e2, "Timezone": 5.50, "DST": "E", '
           '"Source": "s"}')
    r = decoded(spark, [raw])[0]
    assert (r.w_airport_id, r.w_latitude, r.w_longitude, r.w_altitude, r.w_timezone) == \
        ("8", "12.50", "-1e2", "1e2", "5.50")
    assert r.airport_id == 8 and r.altitude is None and r.longitude == -100.0
    assert r.city is None and not r.rules_ok


def test_edge_messages(spark):
    wrong_case = dict(BASE)
    wrong_case["airport id"] = wrong_case.pop("Airport ID")
    dup = '{"Airport ID": "1", "Name": "first", "Name": "second"}'
    bad_utf8 = json.dumps(dict(BASE, Name="X")).encode().replace(b'"X"', b'"\xff\xfeX"')
    rows = decoded(spark, [BASE, dict(BASE, **{"Airport ID": "08", "Altitude": "-12.7"}),
                           "{bad", "", None, "[1, 2]", wrong_case, dup, bad_utf8,
                           dict(BASE, Notes="n" * 30000), dict(BASE, IATA="X" * 11),
                           dict(BASE, Name=" "), dict(BASE, Name="")])
    assert rows[0].rules_ok and rows[0].widths_ok and rows[0].latitude == -6.081689834594727
    assert rows[1].airport_id == 8 and rows[1].altitude == -12
    for i in (2, 3, 4, 5):
        assert not rows[i].parsed and all(rows[i][c] is None for c in SPEC.typed_columns)
    assert rows[6].parsed and rows[6].airport_id is None
    assert rows[7].name == "second"
    assert rows[8].name == "��X" and rows[8].rules_ok
    assert rows[9].rules_ok and rows[9].widths_ok
    assert rows[10].rules_ok and not rows[10].widths_ok
    assert rows[11].rules_ok
    assert not rows[12].rules_ok


def test_errors_list_every_failure_in_field_order(spark):
    r = decoded(spark, [dict(BASE, **{"Airport ID": "x6", "Name": "", "IATA": "X" * 11,
                                      "Latitude": "", "DST": "Z" * 12})])[0]
    assert [(e.field, e.rule) for e in r.errors] == [("airport_id", "null"), ("name", "empty"),
                                                    ("iata", "width"), ("latitude", "null"),
                                                    ("dst", "width")]


def test_numbers_keep_their_text_and_place(spark):
    """Payloads made up for the test: numbers in nested values and strings, repeated keys, text
    behind the object."""
    cases = {
        '{"Notes": {"Altitude": 5}, "Altitude": "7"}': "7",
        '{"Altitude": 5, "Altitude": "7"}': "7",
        '{"Name": "a \\", \\"Altitude\\": 5, b", "Altitude": 12.50}': "12.50",
        '{"Altitude":-1e2}': "-1e2",
        '{"Name": NaN, "City": -Infinity, "Altitude": [1, 2], "Altitude": 3 }': "3",
        '{"Altitude": 007}': None,
        '{"Altitude": 5} {"Altitude": 6}': None,
        '{"Altitude": 5}}': None,
        '[{"Altitude": 5}]': None,
        '5': None,
        "": None,
        '{"Name": "' + "x\\n1" * 50_000 + '", "Altitude": 8}': "8",
    }
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(cases)], "i int, value binary")
    found = {r.i: r.w_altitude for r in R.decode(df, SPEC).select("i", "w_altitude").collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
