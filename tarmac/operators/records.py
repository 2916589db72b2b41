"""Decode, type and validate records carried by messages.

``decode`` adds, per message, the wire texts (``w_<column>``), the typed record columns and
``parsed`` (the payload is a JSON object). ``check`` adds the rule outcome per record:
``rules_ok`` (no typed column NULL, no ``allow_empty = false`` column empty) and
``widths_ok``; ``reject_rows`` keeps the failing records with ``errors``, the list of
(field, rule) failures in field order. Everything is built from
column expressions, so a micro-batch and a whole table run the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.casts import typed_value
from tarmac.functions.json import decode_wire
from tarmac.functions.text import fits_width, utf8_text
from tarmac.spec import RecordSpec

WIRE_PREFIX = "w_"


def wire_col(column_name: str) -> str:
    return WIRE_PREFIX + column_name


def decode(messages: DataFrame, spec: RecordSpec) -> DataFrame:
    """Add ``value_text``, ``parsed``, the wire texts and the typed columns."""
    df = messages.withColumn("value_text", utf8_text(F.col("value")))
    parse, fields = decode_wire(F.col("value_text"), spec)
    is_object, fields = fields[0], fields[1:]
    by_name = dict(zip(spec.wire_names, fields))
    df = df.select("*", *parse)
    df = df.select(*messages.columns, "value_text", is_object, F.struct(
        *[by_name[r.wire_name].alias(wire_col(r.column_name)) for r in spec.typed]).alias("_w"))

    def wire(r):
        return F.col("_w").getField(wire_col(r.column_name))

    # Wire texts and typed values leave through one generator: filters on them (validity)
    # stop above it instead of being pushed below with copies of the JSON parse and casts.
    out = F.struct(*[wire(r).alias(wire_col(r.column_name)) for r in spec.typed],
                   *[typed_value(wire(r), r.data_type).alias(r.column_name) for r in spec.typed])
    return df.select(*messages.columns, "value_text", F.col("_is_object").alias("parsed"),
                     F.inline(F.array(out)))


def rules_ok(spec: RecordSpec) -> Column:
    cond = F.lit(True)
    for r in spec.typed:
        c = F.col(r.column_name)
        cond = cond & c.isNotNull()
        if not r.allow_empty:
            cond = cond & (c != F.lit(""))
    return cond


def widths_ok(spec: RecordSpec) -> Column:
    cond = F.lit(True)
    for r in spec.typed:
        if r.max_width is not None and r.data_type == "string":
            cond = cond & fits_width(F.col(r.column_name), r.max_width)
    return cond


def _failure(field: str, rule: str) -> Column:
    return F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule"))


def errors(spec: RecordSpec) -> Column:
    """Every (field, rule) failure of a record, in field position order."""
    items = []
    for r in spec.typed:
        c = F.col(r.column_name)
        cond = F.when(c.isNull(), _failure(r.column_name, "null"))
        if not r.allow_empty:
            cond = cond.when(c == F.lit(""), _failure(r.column_name, "empty"))
        if r.max_width is not None and r.data_type == "string":
            cond = cond.when(~fits_width(c, r.max_width), _failure(r.column_name, "width"))
        items.append(cond)
    return F.array_compact(F.array(*items))


def check(typed: DataFrame, spec: RecordSpec) -> DataFrame:
    return (typed.withColumn("rules_ok", rules_ok(spec))
            .withColumn("widths_ok", widths_ok(spec)))


def reject_rows(checked: DataFrame, spec: RecordSpec) -> DataFrame:
    """Messages that fail the record rules or a width, with all their failures."""
    return (checked.where(~(F.col("rules_ok") & F.col("widths_ok")))
            .withColumn("errors", errors(spec)))
