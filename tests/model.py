"""A plain-Python model of the record pipeline, used as a brute-force check.

It reads the parquet tables with pyarrow and follows the written rules one message at a
time; it shares no code with the library.
"""

from __future__ import annotations

import bisect
import json
import math
import re

import numpy as np
import pyarrow.parquet as pq

WIRE = ["Airport ID", "Name", "City", "Country", "IATA", "ICAO", "Latitude", "Longitude",
        "Altitude", "Timezone", "DST", "Database Timezone", "Type", "Source"]
COLS = ["airport_id", "name", "city", "country", "iata", "icao", "latitude", "longitude",
        "altitude", "timezone", "dst", "source"]
WIRE_OF = dict(zip(COLS, ["Airport ID", "Name", "City", "Country", "IATA", "ICAO", "Latitude",
                          "Longitude", "Altitude", "Timezone", "DST", "Source"]))
KIND = {"airport_id": "int", "latitude": "float", "longitude": "float", "altitude": "int"}
WIDTH = {"name": 255, "city": 255, "country": 255, "iata": 10, "icao": 10, "timezone": 50,
         "dst": 10, "source": 255}
TABLE = ["airport_id", "name", "city", "country", "iata", "icao", "latitude", "longitude",
         "altitude", "timezone", "dst", "database_timezone_type", "source"]

_WS = " \t\n\x0b\f\r"
_INT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]*)")
_FLOAT = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)")


def to_int(text):
    if text is None:
        return None
    t = text.strip(_WS)
    if not _INT.fullmatch(t):
        return None
    whole = t.split(".")[0]
    v = 0 if whole in ("", "+", "-") else int(whole)
    return v if -2**31 <= v < 2**31 else None


def to_float(text):
    if text is None:
        return None
    t = text.strip(_WS)
    if not _FLOAT.fullmatch(t):
        return None
    with np.errstate(over="ignore"):
        return float(np.float32(float(t.rstrip("fFdD"))))


def fits(text, width):
    return text is None or len(text.rstrip(" ")) <= width


def field_text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (dict, list)):
        return json.dumps(x, separators=(",", ":"), ensure_ascii=False)
    return x   # numbers arrive as their literal text


def decode(value: bytes | None):
    if value is None:
        return None
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_float=str, parse_int=str,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def messages(tables_dir: str):
    """Distinct messages with their batch id, in message order."""
    t = pq.read_table(f"{tables_dir}/topic_messages.parquet").to_pylist()
    log = pq.read_table(f"{tables_dir}/batch_offsets.parquet").to_pylist()
    ranges = {}
    for r in log:
        if r["end_offset"] > r["start_offset"]:
            ranges.setdefault((r["topic"], r["partition"]), []).append(
                (r["start_offset"], r["end_offset"], r["batch_id"]))
    for v in ranges.values():
        v.sort()
    seen = {}
    for r in t:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    out = []
    for (topic, part, off), r in seen.items():
        rs = ranges.get((topic, part), [])
        i = bisect.bisect_right([s for s, _, _ in rs], off) - 1
        batch = rs[i][2] if i >= 0 and rs[i][0] <= off < rs[i][1] else None
        out.append(dict(r, batch_id=batch))
    out.sort(key=lambda m: (m["batch_id"] if m["batch_id"] is not None else -1, m["partition"], m["offset"]))
    return out


def typed(msg):
    obj = decode(msg["value"])
    rec = {"partition": msg["partition"], "offset": msg["offset"], "batch_id": msg["batch_id"],
           "parsed": obj is not None}
    for c in COLS:
        text = field_text(obj.get(WIRE_OF[c])) if obj is not None else None
        rec["w_" + c] = text
        kind = KIND.get(c, "string")
        rec[c] = to_int(text) if kind == "int" else to_float(text) if kind == "float" else text
    return rec


def failures(rec):
    out = []
    for c in COLS:
        v = rec[c]
        if v is None:
            out.append((c, "null"))
        elif c == "name" and v == "":
            out.append((c, "empty"))
        elif c in WIDTH and not fits(v, WIDTH[c]):
            out.append((c, "width"))
    return out


def rules_ok(rec):
    return all(rec[c] is not None for c in COLS) and rec["name"] != ""


def widths_ok(rec):
    return all(fits(rec[c], w) for c, w in WIDTH.items())


def table_row(rec):
    row = {c: rec[c] for c in COLS}
    for c, w in WIDTH.items():
        row[c] = row[c][:w]
    row["database_timezone_type"] = None
    return row


def lookup(tables_dir: str):
    return {r["airport_id"]: r for r in pq.read_table(f"{tables_dir}/airport_lookup.parquet").to_pylist()}


def ingest(tables_dir: str, atomic: bool = False, start_empty: bool = False):
    """Apply batches one after another, as the stream does."""
    table = {} if start_empty else lookup(tables_dir)
    recs = [typed(m) for m in messages(tables_dir)]
    batches = {}
    for r in recs:
        batches.setdefault(r["batch_id"], []).append(r)
    for b in sorted(batches, key=lambda x: (x is None, x)):
        ok = [r for r in batches[b] if rules_ok(r)]
        if atomic and any(not widths_ok(r) for r in ok):
            continue
        for r in ok:
            if widths_ok(r):
                table[r["airport_id"]] = table_row(r)
    return table


def rank(counts: dict, n: int | None = 20):
    items = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None,
                                                  [ord(ch) for ch in (kv[0] or "")]))
    if n:
        items = items[:n]
    return [(i + 1, c, k) for i, (c, k) in enumerate(items)]


def same_float(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) and math.isnan(b):
        return True
    return a == b


def history(tables_dir: str):
    """(batch_id, {country: count}) after each batch of the batch log, applied in order."""
    table = lookup(tables_dir)
    log = pq.read_table(f"{tables_dir}/batch_offsets.parquet").to_pylist()
    recs = [typed(m) for m in messages(tables_dir)]
    by_batch = {}
    for r in recs:
        by_batch.setdefault(r["batch_id"], []).append(r)
    out = []
    for b in sorted({r["batch_id"] for r in log}):
        for r in by_batch.get(b, []):
            if rules_ok(r) and widths_ok(r):
                table[r["airport_id"]] = table_row(r)
        counts = {}
        for row in table.values():
            counts[row["country"]] = counts.get(row["country"], 0) + 1
        out.append((b, counts))
    return out
