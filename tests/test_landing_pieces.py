"""Files cut into pieces of a few bytes give the same records as a plain walk over their characters."""

import io
import random
import zipfile

import pytest

from tarmac.sources.landing import LandedFiles, large_file_pieces


def plain_records(text):
    """The CSV rules, one character at a time."""
    rows, row, field, i, state = [], [], "", 0, "start"
    text = text.removeprefix("﻿")
    while i < len(text):
        c = text[i]
        if state == "quoted":
            if c == '"' and text[i + 1:i + 2] == '"':
                field, i = field + c, i + 1
            elif c == '"':
                state = "field"
            else:
                field += c
        elif c == '"' and state == "start":
            state = "quoted"
        elif c == ",":
            row, field, state = [*row, field], "", "start"
        elif c == "\n" or text[i:i + 2] == "\r\n":
            i += c == "\r"
            if row or field or state == "field":
                rows.append([*row, field])
            row, field, state = [], "", "start"
        else:
            field, state = field + c, "field"
        i += 1
    if row or field or state != "start":
        rows.append([*row, field])
    return rows


def made_up_csv(rng, lines):
    parts = ["a", "é", "€", '""', '"x,y"', '"l1\nl2"', '"l1\r\n\r\n""l2"', '"', 'b"c', "\r", " ", ",", ",", ",", "\n", "\r\n", "\n\n"]
    return rng.choice(["", "﻿", "\n\r\n"]) + "".join(rng.choice(parts[:7] + parts[8:] if rng.random() < 0.999 else parts) for _ in range(lines))


def archive(members, method):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return out.getvalue()


@pytest.fixture(scope="module")
def landed():
    rng = random.Random(8)
    texts = {f"{i:02}.csv": made_up_csv(rng, rng.choice([0, 3, 40, 400])) for i in range(40)}
    files = {name: text.encode() for name, text in texts.items()}
    want = {(name, None): plain_records(text) for name, text in texts.items()}
    for path, method in (("d.zip", zipfile.ZIP_DEFLATED), ("s.zip", zipfile.ZIP_STORED), ("b.zip", zipfile.ZIP_BZIP2)):
        files[path] = archive(texts, method)
        want |= {(path, name): plain_records(text) for name, text in texts.items()}
    return files, want


@pytest.mark.parametrize("piece_bytes", [1, 13, 1 << 20])
def test_records_do_not_depend_on_the_pieces(spark, landed, piece_bytes):
    files, want = landed
    df = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary").repartition(3)
    got = {}
    for r in LandedFiles(df, piece_bytes).records().collect():
        got.setdefault((r.path, r.member), []).append((r.row_no, r.fields, r.header))
    for key, rows in want.items():
        assert sorted(got.get(key, [])) == [(i, fields, rows[0]) for i, fields in enumerate(rows) if i], key


def test_damaged_member_spoils_its_archive_only(spark, landed):
    files, _ = landed
    broken = bytearray(files["d.zip"])
    largest = max(zipfile.ZipFile(io.BytesIO(files["d.zip"])).infolist(), key=lambda i: i.compress_size)
    broken[largest.header_offset + 40 + largest.compress_size // 2] ^= 0xFF  # a byte changed for the test
    df = spark.createDataFrame([("broken.zip", broken), ("cut.zip", bytearray(files["s.zip"][:-30])), ("03.csv", bytearray(b"k\n1\n"))], "path string, content binary")
    found = LandedFiles(df, 50)
    assert {r.path for r in found.records().collect()} == {"03.csv"}
    assert {r.path: (r.kind, r.csv_members, r.records) for r in found.inventory().collect()} == {
        "broken.zip": ("unreadable", 0, 0), "cut.zip": ("unreadable", 0, 0), "03.csv": ("csv", 1, 1)}


def test_large_files_are_read_by_ranges(spark, tmp_path):
    text = "\n" + made_up_csv(random.Random(9), 5000).lstrip("﻿")
    path = tmp_path / "large.csv"
    path.write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        none = spark.createDataFrame([], "path string, content binary")
        found = LandedFiles(none, more=large_file_pieces(spark, str(path), 200))
        assert found.chunks.where("data is not null").count() > 10
        got = sorted((r.row_no, r.fields) for r in found.records().collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i, fields) for i, fields in enumerate(plain_records(text)) if i]


def test_folder_with_a_large_file(spark, tmp_path, monkeypatch):
    """Files above the limit, lowered for the test, load like others."""
    from tarmac.spec import RecordSpec
    from tarmac.streaming.folder import FolderIngest, folder_stream

    spec = RecordSpec.airports()
    header = ",".join(spec.wire_names)
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text(header + "\n1,Alder,X,Norland,ALD,NALD,1.5,2.5,10,1,E,Z,airport,survey\n")
    (landing / "b.csv").write_text(header + "\n" + "".join(f"{i},Field {i},X,Norland,ALD,NALD,1.5,2.5,10,1,E,Z,airport,survey\n" for i in range(2, 90)))
    (landing / "c.csv").write_bytes(archive({"x.csv": "k\n" + "1\n" * 4000}, zipfile.ZIP_STORED))  # an archive that is too large
    monkeypatch.setattr(FolderIngest, "most_bytes", 1000)
    job = FolderIngest(spark, spec, str(tmp_path / "job"), spark.createDataFrame([], spec.table_schema()))
    job.run(folder_stream(spark, str(landing)))
    assert sorted(r.airport_id for r in job.table().collect()) == list(range(1, 90))
    assert [r.path.rpartition("/")[2] for r in job.unreadable().collect()] == ["c.csv"]
