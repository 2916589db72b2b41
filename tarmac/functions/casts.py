"""Typing of wire texts.

Wire values are text. Typing follows the lenient, non-ANSI cast rules the records were
published under, independent of the session's ANSI setting:

* ``int``: white space trimmed, an optional sign and digits with an optional fraction
  (``12.``, ``.5`` and ``.`` give 12, 0 and 0); the fraction is cut toward zero; anything
  else, or a value outside 32 bits, gives NULL (``1e2``, ``NaN``, ``''``, ``\\N``).
* ``float``: the trimmed text read as a 32-bit float (decimal or exponent form, ``NaN``,
  ``Infinity``, optional ``f``/``d`` suffix; overflow gives infinity), widened exactly to
  double; junk gives NULL.
* ``string``: unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)$"
_FLOAT_TEXT = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)$"


_WHITE_SPACE = " \t\n\u000b\f\r"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE))


def to_int32(text: Column) -> Column:
    t = _trimmed(text)
    whole = F.substring_index(t, ".", 1)        # sign and digits before any fraction
    digits = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(t.rlike(_INT_TEXT), digits.try_cast("int"))


def to_float32(text: Column) -> Column:
    t = _trimmed(text)
    return F.when(t.rlike(_FLOAT_TEXT), t.try_cast("float").cast("double"))


def typed_value(text: Column, data_type: str) -> Column:
    if data_type == "int":
        return to_int32(text)
    if data_type == "float":
        return to_float32(text)
    if data_type == "string":
        return text
    raise ValueError(f"unknown data type {data_type!r}")
