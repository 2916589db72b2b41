"""JSON payloads: decoding against the wire schema, key census and encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.spec import RecordSpec

_CORRUPT = "_corrupt_payload"

# The text up to a bare number, strings skipped whole, and the number (RFC 8259). Each match
# begins where the last one ended, so digits inside strings are never taken for numbers.
_BARE_NUMBER = (r'(?s)\G((?:[^"\-0-9]++|-(?![0-9])|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*+[,}\]])")


def wire_struct(spec: RecordSpec) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in spec.wire_names])


def decode_wire(text: Column, spec: RecordSpec) -> list[list[Column]]:
    """Parse a JSON object against the wire schema, all fields as text.

    Names match exactly (case included), extra keys are ignored and of a repeated key the last
    value counts. A string gives its content, null or an absent key NULL, and a number its
    literal text as written: the parser would re-print ``12.50``, so bare numbers are quoted
    first. A NULL, empty, truncated or non-object payload, and an object followed by other
    text, gives NULL fields.

    Returns two projection steps: the first parses once (``_json``), the second derives
    ``_is_object`` and one column per wire field from it. Keeping them apart stops the
    optimizer from re-parsing the payload once per field.
    """
    quoted = F.when(text.rlike(r":\s*-?[0-9]"), F.regexp_replace(text, _BARE_NUMBER, '$1"$2"')).otherwise(text)
    # The parser ignores what follows a complete value. Inside another object it cannot.
    schema = (T.StructType().add("payload", wire_struct(spec)).add("end", T.StringType())
              .add(_CORRUPT, T.StringType()))
    parsed = F.from_json(F.concat(F.lit('{"payload":'), quoted, F.lit(',"end":"end"}')), schema,
                         {"columnNameOfCorruptRecord": _CORRUPT})
    json = F.col("_json")
    is_object = F.coalesce(json.getField(_CORRUPT).isNull() & json.getField("payload").isNotNull()
                           & (json.getField("end") == "end"), F.lit(False))
    fields = [F.when(is_object, json.getField("payload").getField(n)).alias(n) for n in spec.wire_names]
    return [[parsed.alias("_json")], [is_object.alias("_is_object"), *fields]]
