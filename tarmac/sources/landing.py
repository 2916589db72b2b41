"""Landed files held as bytes (``path, modificationTime, length, content``), the shape of
Spark's ``binaryFile`` source.

A file is a ZIP archive when its content starts with the ZIP signature, whatever its
name; its members whose names end in ``.csv`` (any case) are read in member-name order.
Any other non-empty file is read as one CSV. A damaged archive has no records and is
reported as unreadable in the inventory. CSV rules: UTF-8 (a leading byte-order mark
dropped, undecodable bytes replaced), the first record that is not blank is the header, quoted fields with
doubled quotes, commas and line breaks, LF or CRLF line ends, blank lines skipped, nothing trimmed.

Files are spread over tasks in pieces. Plain files are cut into byte ranges at line ends; the
directory of an archive says where each member lies, and members are unpacked as streams. Whether a
piece begins inside a quoted field, and with which record number, follows from the pieces before
it: each is counted for both cases, and the counts are chained per file. A record that runs
over several pieces is read where it begins, with the missing lines joined to it.
"""

from __future__ import annotations

import io
import re
import struct
import sys
import zipfile
import zlib
from bz2 import BZ2Decompressor
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import materialize, settings

# Ship this module's parsing functions to the Python workers by value, so executors need
# only the standard library and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ZIP_SIGNATURE = b"PK\x03\x04"

RECORD_SCHEMA = ("path string, member string, row_no int, fields array<string>, "
                 "header array<string>")

#: Bytes of text that one piece holds, as long as its lines are shorter.
PIECE_BYTES = 16 << 20
#: Arrow batches of whole files or pieces are held to this size.
BATCH = {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}

_OUT_ROWS, _OUT_BYTES = 8192, 32 << 20
_UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, OSError, struct.error, ValueError)

#: A quote that begins a field, and the rest of a quoted field up to its closing quote.
_OPENING = re.compile(rb'(?<![^,\n])"')
_CLOSING = re.compile(rb'[^"]*+(?:""[^"]*+)*+"')
_QUOTED = re.compile(r'"([^"]*+(?:""[^"]*+)*+)(?:"([^,]*+)|\Z)')


def file_kind(content: bytes) -> str:
    if not content:
        return "empty"
    return "zip" if content[:4] == ZIP_SIGNATURE else "csv"


# -- where the pieces of a file lie ---------------------------------------------------------
_PLAN = "kind string, members int, entry string, at long, start int, length int, method int, crc long"


def _pieces(content: bytes, size: int) -> Iterator[tuple]:
    """First the file's kind and number of CSVs, then where its pieces lie. The plain file's own
    entry has no name; ``at`` orders the pieces of an entry."""
    kind = file_kind(content)
    if kind != "zip":
        yield kind, int(kind == "csv"), None, 0, 0, 0, 0, None
        start = 0
        while start < len(content):
            end = content.find(b"\n", start + size - 1) + 1 or len(content)
            yield None, None, "", start, start, end - start, 0, None
            start = end
        return
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = {i.filename: i for i in archive.infolist() if not i.is_dir() and i.filename.lower().endswith(".csv")}
        plan = []
        for name, info in members.items():
            signature, name_length, extra_length = struct.unpack_from("<4s22x2H", content, info.header_offset)
            start = info.header_offset + 30 + name_length + extra_length
            if signature != ZIP_SIGNATURE or info.flag_bits & 1 or start + info.compress_size > len(content):
                raise zipfile.BadZipFile(name)
            plan.append((None, None, name, 0, start, info.compress_size, info.compress_type, info.CRC))
    except _UNREADABLE:
        yield "unreadable", 0, None, 0, 0, 0, 0, None
        return
    yield kind, len(plan), None, 0, 0, 0, 0, None
    yield from plan


def _plan_column(size: int):
    names = [c.split()[0] for c in _PLAN.split(", ")]

    @F.pandas_udf(f"array<struct<{_PLAN}>>")
    def plan(contents: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, p)) for p in _pieces(c or b"", size)] for c in contents], dtype=object)

    return plan


# -- the texts of the pieces ------------------------------------------------------------------
_CHUNKS = "path string, kind string, members int, entry string, at long, alone boolean, data binary"


def _unpacked(data: bytes, method: int, size: int) -> Iterator[bytes]:
    """A member's text in blocks of at most ``size``."""
    if method == zipfile.ZIP_STORED:
        yield from (data[i:i + size] for i in range(0, len(data), size))
    elif method == zipfile.ZIP_DEFLATED:
        stream = zlib.decompressobj(-zlib.MAX_WBITS)
        while data and not stream.eof:
            yield stream.decompress(data, size)
            data = stream.unconsumed_tail
        yield stream.flush()
        if not stream.eof:
            raise EOFError
    elif method == zipfile.ZIP_BZIP2:
        stream = BZ2Decompressor()
        while not stream.eof:
            block = stream.decompress(data, size)
            if not block and stream.needs_input:
                raise EOFError
            yield block
            data = b""
    else:
        raise NotImplementedError(f"compression method {method}")


def _member_texts(data: bytes, method: int, crc: int, size: int) -> Iterator[bytes]:
    """A member's text in pieces that end with a line; raises if it is damaged."""
    held, check = [], 0
    for block in _unpacked(data, method, size):
        check = zlib.crc32(block, check)
        if end := block.rfind(b"\n") + 1:
            yield b"".join([*held, block[:end]])
            held = []
        held.append(block[end:])
    if check != crc:
        raise zipfile.BadZipFile("checksum")
    yield b"".join(held)


def _texts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("kind", pa.string()), ("members", pa.int32()), ("entry", pa.string()),
                            ("at", pa.int64()), ("alone", pa.bool_()), ("data", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                if row["crc"] is None:
                    yield pa.RecordBatch.from_pylist([{k: row.get(k) for k in schema.names}], schema)
                    continue
                at, before = 0, None
                try:  # a piece is held back until it is known whether it is the only one
                    for text in _member_texts(row["data"], row["method"], row["crc"], size):
                        if text:
                            if before is not None:
                                yield pa.RecordBatch.from_pylist([{**before, "alone": False}], schema)
                            before = {"path": row["path"], "entry": row["entry"], "at": at, "data": text}
                            at += len(text)
                    if before is not None:
                        yield pa.RecordBatch.from_pylist([{**before, "alone": before["at"] == 0}], schema)
                except _UNREADABLE:
                    yield pa.RecordBatch.from_pylist([{"path": row["path"], "kind": "unreadable", "members": 0}], schema)

    return run


# -- records --------------------------------------------------------------------------------------
def _inside_after(line: bytes, inside: bool) -> bool:
    """Whether a quoted field is open at the end of a line, given whether one is at its start."""
    at = 0
    while True:
        if inside:
            closing = _CLOSING.match(line, at)
            if not closing:
                return True
            at = closing.end()
        opening = _OPENING.search(line, at)
        if not opening:
            return False
        at, inside = opening.end(), True


def _blank(line: bytes) -> bool:
    return line in (b"\n", b"\r\n", b"")


def _tally(data: bytes, inside: bool) -> tuple[bool, int, int]:
    """Of a piece that begins inside a quoted field or not: whether it ends inside one, how many
    records begin in it, and how many bytes belong to a record that began before."""
    n = lead = 0
    began_inside = inside
    for line in io.BytesIO(data):
        n += not (inside or _blank(line))
        if b'"' in line:
            inside = _inside_after(line, inside)
        if began_inside:
            lead += len(line)
            began_inside = inside
    return inside, n, lead


def split_fields(record: str) -> list[str]:
    """The fields of one record. Text after a closing quote belongs to the field as it stands."""
    if '"' not in record:
        return record.split(",")
    fields, at = [], 0
    while at <= len(record):
        if quoted := _QUOTED.match(record, at):
            fields.append(quoted[1].replace('""', '"') + (quoted[2] or ""))
            at = quoted.end() + 1
        else:
            end = record.find(",", at)
            end = len(record) if end < 0 else end
            fields.append(record[at:end])
            at = end + 1
    return fields


def csv_records(data: bytes, lead: int = 0) -> Iterator[list[str]]:
    """The records that begin in a piece, after the ``lead`` bytes of an earlier one."""
    held, inside = [], False
    source = io.BytesIO(data)
    source.seek(lead)
    for line in source:
        if b'"' in line or inside:
            inside = _inside_after(line, inside)
            held.append(line)
            if inside:
                continue
            line, held = b"".join(held), []
        if not _blank(line):
            yield split_fields(_without_end(line).decode(errors="replace"))
    if held:
        yield split_fields(b"".join(held).decode(errors="replace"))


def _without_end(line: bytes) -> bytes:
    return line[:-2] if line.endswith(b"\r\n") else line[:-1] if line.endswith(b"\n") else line


def _parsed(headers_only: bool = False):
    """Records of pieces. The header comes with the row, or is the piece's first record."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("member", pa.string()), ("row_no", pa.int32()),
                            ("fields", pa.list_(pa.string())), ("header", pa.list_(pa.string()))])
        rows, held = [], 0
        for batch in batches:
            for piece in batch.to_pylist():
                data = b"".join([piece["data"], *(piece.get("rest") or ())])
                if piece["at"] == 0 and data.startswith(b"\xef\xbb\xbf"):
                    data = data[3:]
                n, header = piece.get("first_no") or 0, piece.get("header")
                # The missing lines of the last record are no records of this piece.
                for fields in csv_records(data, piece.get("lead") or 0):
                    if header is None:
                        header = fields
                        if headers_only:
                            rows.append((piece["path"], piece["entry"], 0, [], header))
                            break
                    elif n:
                        rows.append((piece["path"], piece["entry"] or None, n, fields, header))
                        held += sum(map(len, fields))
                    n += 1
                    if len(rows) >= _OUT_ROWS or held >= _OUT_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return run


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, entry, at, data in zip(*(batch.column(c).to_pylist() for c in ("path", "entry", "at", "data"))):
            data = data[3:] if at == 0 and data.startswith(b"\xef\xbb\xbf") else data
            open_0, n_0, _ = _tally(data, False)
            open_1, n_1, lead = _tally(data, True)
            yield pa.RecordBatch.from_pydict({"path": [path], "entry": [entry], "at": [at], "open_0": [open_0], "n_0": [n_0],
                                              "open_1": [open_1], "n_1": [n_1], "lead": [lead]})


_TALLIES = "path string, entry string, at long, open_0 boolean, n_0 long, open_1 boolean, n_1 long, lead long"
_PLACES = "path string, entry string, at long, first_no long, lead long, began_at long"


def _chained(tallies: pd.DataFrame) -> pd.DataFrame:
    """Per piece of one file: the number of its first record, the bytes of a record that began before,
    and the piece where that one began."""
    tallies = tallies.sort_values("at")
    inside, n, began, places = False, 0, None, []
    for t in tallies.itertuples():
        places.append((n, t.lead if inside else 0, began if inside else None))
        started = t.n_1 if inside else t.n_0
        inside = t.open_1 if inside else t.open_0
        began = t.at if started else began
        n += started
    found = pd.DataFrame(places, columns=["first_no", "lead", "began_at"]).astype({"began_at": "Int64"})
    return pd.concat([tallies[["path", "entry", "at"]].reset_index(drop=True), found], axis=1)


class LandedFiles:
    """The texts of landed files in pieces, written once for all that is read from them. ``more``
    are pieces of files too large to be held as one row (:func:`large_file_pieces`)."""

    def __init__(self, files: DataFrame, piece_bytes: int = PIECE_BYTES, more: DataFrame | None = None) -> None:
        self.spark = files.sparkSession
        with settings(self.spark, BATCH):
            planned = files.select("path", "content", F.explode(_plan_column(piece_bytes)(F.col("content"))).alias("piece"))
            data = F.substring("content", F.col("piece.start") + 1, F.col("piece.length"))
            whole = (F.col("piece.at") == 0) & (F.col("piece.length") == F.length("content"))
            pieces = planned.select("path", "piece.*", whole.alias("alone"), data.alias("data")).repartition("path", "entry", "at")
            chunks = pieces.mapInArrow(_texts(piece_bytes), _CHUNKS)
            self.chunks = materialize(chunks if more is None else chunks.unionByName(more, allowMissingColumns=True))

    def unreadable(self) -> DataFrame:
        """Paths of damaged archives."""
        return self.chunks.where("kind = 'unreadable'").select("path").distinct()

    def records(self) -> DataFrame:
        """One row per record, as :func:`landed_records` says."""
        texts = self.chunks.where("entry is not null").join(self.unreadable(), "path", "left_anti")
        alone = texts.where("alone").select("path", "entry", "at", "data").mapInArrow(_parsed(), RECORD_SCHEMA)
        if self.chunks.where("not alone and entry is not null").isEmpty():
            return alone
        key = ["path", "entry", "at"]
        parts = texts.where("not alone").select(*key, "data")
        with settings(self.spark, BATCH):
            places = materialize(parts.mapInArrow(_tallies, _TALLIES).groupBy("path", "entry").applyInPandas(_chained, _PLACES))
        overhang = places.where("began_at is not null").join(parts, key).select(
            "path", "entry", F.col("began_at").alias("at"), F.struct("at", F.substring("data", F.lit(1), F.col("lead").cast("int")).alias("text")).alias("part"))
        rest = overhang.groupBy(*key).agg(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["text"]).alias("rest"))
        placed = parts.join(places, key).join(rest, key, "left")
        first = placed.where("first_no = 0").select(*key, "data", "lead", "rest").mapInArrow(_parsed(headers_only=True), RECORD_SCHEMA)
        headers = first.select("path", F.col("member").alias("entry"), "header")
        rows = placed.join(headers, ["path", "entry"]).select(*key, "data", "first_no", "lead", "rest", "header")
        return alone.union(rows.mapInArrow(_parsed(), RECORD_SCHEMA))

    def inventory(self) -> DataFrame:
        """One row per file, as :func:`landed_inventory` says."""
        files = self.chunks.where("kind is not null").groupBy("path").agg(F.max_by("kind", F.col("kind") == "unreadable").alias("kind"), F.min("members").alias("csv_members"))
        records = self.records().groupBy("path").agg(F.count("*").alias("records"), F.count_if(F.size("fields") != F.size("header")).alias("malformed"))
        return files.join(records, "path", "left").na.fill(0, ["records", "malformed"])


def landed_records(files: DataFrame) -> DataFrame:
    """One row per CSV record of the landed files: ``path``, ``member`` (NULL for a plain
    file), ``row_no`` (1-based in its file or member), ``fields`` as found and the
    ``header``. Only ``path`` and ``content`` are read from the files."""
    return LandedFiles(files).records()


def landed_inventory(files: DataFrame) -> DataFrame:
    """One row per landed file: kind by content, CSV members, records and malformed records."""
    return LandedFiles(files).inventory()


def large_file_pieces(spark: SparkSession, path: str, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """A plain CSV of any size from storage, in pieces. Spark deals out its byte ranges and reads
    whole lines; those of a range follow each other and are joined to pieces. An archive counts as
    unreadable."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, at, held, size = None, 0, [], 0

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"at": pa.array([at], pa.int64()), "data": pa.array([b"".join(held)], pa.binary())})

        for batch in batches:
            for line, block in zip(batch.column("line").to_pylist(), batch.column("start").to_pylist()):
                if held and (block != start or size >= piece_bytes):
                    yield piece()
                    at, held, size = at + size, [], 0
                if block != start:
                    start = at = block
                held.append(line + b"\n")
                size += len(line) + 1
        if held:
            yield piece()

    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("line"), F.col("_metadata.file_block_start").alias("start"))
    pieces = lines.mapInArrow(run, "at long, data binary").select(F.lit(path).alias("path"), F.lit("").alias("entry"), "at", F.lit(False).alias("alone"), "data")
    is_archive = lines.where("start = 0").limit(1).where(F.substring("line", 1, 4) == F.lit(ZIP_SIGNATURE))
    kind = "csv" if is_archive.isEmpty() else "unreadable"
    kind = spark.range(1).select(F.lit(path).alias("path"), F.lit(kind).alias("kind"), F.lit(int(kind == "csv")).alias("members"))
    return pieces.unionByName(kind, allowMissingColumns=True)


def read_landing(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Landed files straight from storage with Spark's binary file source."""
    return spark.read.format("binaryFile").load(paths)


def field_by_name(name: str):
    """The record's text under a header name: NULL when the header lacks it or the record
    is short (a missing trailing field)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def field_at(index: int):
    """The record's text at a 0-based position; NULL past the end of a short record."""
    return F.try_element_at(F.col("fields"), F.lit(index + 1))
