"""Column functions against hand-written cases."""

import pytest
from pyspark.sql import functions as F

from tarmac.functions.casts import to_float32, to_int32
from tarmac.functions.text import cut_to_width, fits_width, gauge_label, utf8_text

INT_CASES = [("12", 12), (" 12 ", 12), ("12.", 12), ("12.7", 12), ("-12.7", -12), (".5", 0),
             (".", 0), ("1e2", None), ("2147483648", None), ("2147483647", 2147483647),
             ("-2147483648", -2147483648), ("0008", 8), ("x6", None), ("NaN", None), ("", None),
             ("\\N", None), ("-", None), ("1.2.3", None), ("1_000", None), ("0x1F", None),
             ("99999999999999999999", None), (None, None), ("+7", 7)]
FLOAT_CASES = [("12", 12.0), ("12.7", 12.699999809265137), ("-12.7", -12.699999809265137),
               (".5", 0.5), (".", None), ("1e2", 100.0), ("1.5f", 1.5), ("1e50", float("inf")),
               ("NaN", "NaN"), ("", None), ("\\N", None), ("-", None), ("1.2.3", None),
               ("-6.081689834590001", -6.081689834594727), (" 42 ", 42.0), ("Infinity", float("inf"))]


def test_int_cast(spark):
    df = spark.createDataFrame([(t,) for t, _ in INT_CASES], "t string")
    got = [r[0] for r in df.select(to_int32(F.col("t"))).collect()]
    assert got == [v for _, v in INT_CASES]


def test_float_cast(spark):
    df = spark.createDataFrame([(t,) for t, _ in FLOAT_CASES], "t string")
    got = [r[0] for r in df.select(to_float32(F.col("t"))).collect()]
    got = ["NaN" if g is not None and g != g else g for g in got]
    assert got == [v for _, v in FLOAT_CASES]


@pytest.mark.parametrize("text,width,fits,stored", [
    ("abc", 3, True, "abc"), ("abc   ", 3, True, "abc"), ("abcd", 3, False, None),
    ("ab c ", 3, False, None), ("   ", 2, True, "  "), ("é" * 10, 10, True, "é" * 10)])
def test_widths(spark, text, width, fits, stored):
    r = spark.createDataFrame([(text,)], "t string").select(
        fits_width(F.col("t"), width).alias("f"), cut_to_width(F.col("t"), width).alias("c")).first()
    assert r.f is fits
    if fits:
        assert r.c == stored


def test_labels_and_utf8(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("Unknown",), ("Norland",)], "c string")
    assert [r[0] for r in df.select(gauge_label(F.col("c"))).collect()] == \
        ["Unknown", "Unknown", " ", "Unknown", "Norland"]
    # Deliberately malformed UTF-8 bytes, made up for the test.
    raw = b"ab\xff\xfec\xe2\x82"
    b = spark.createDataFrame([(bytearray(raw),), (None,)], "b binary")
    assert [r[0] for r in b.select(utf8_text(F.col("b"))).collect()] == \
        [raw.decode("utf-8", "replace"), None]
