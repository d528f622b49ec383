"""The file-drop jobs against a plain-Python shredder, on the stored file drop (regular and
odd copies) and on small hand-made files with every framing trap."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import plain_shredder as plain
from compare import spark_rows
from conftest import data_root
from elrwatch.functions.text import rstrip, strip
from elrwatch.operators import shred
from elrwatch.plans import catalog
from elrwatch.schema import FILE_SCHEMA
from elrwatch.sources import files as fsrc

FOLDERS = ["sf0.001", "odd"]


def stored_files(folder: str) -> list[dict]:
    return pq.read_table(f"{data_root()}/{folder}/message_files.parquet").to_pylist()


def expected_messages(files, split=plain.messages):
    return sorted(
        ((f["path"], i, m) for f in files for i, m in enumerate(split(plain.decode(f["content"])), 1)),
        key=repr,
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_batches(spark, folder):
    got = spark_rows(catalog.split_batches(spark, f"{data_root()}/{folder}"))[1]
    assert got == [tuple(float(v) if isinstance(v, int) else v for v in r) for r in expected_messages(stored_files(folder))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_batches_anywhere(spark, folder):
    got = spark_rows(catalog.split_batches_anywhere(spark, f"{data_root()}/{folder}"))[1]
    want = expected_messages(stored_files(folder), plain.messages_anywhere)
    assert got == [tuple(float(v) if isinstance(v, int) else v for v in r) for r in want]


@pytest.mark.parametrize("folder", FOLDERS)
def test_explode_segments(spark, folder):
    got = spark_rows(catalog.explode_segments(spark, f"{data_root()}/{folder}"))[1]
    want = []
    for path, no, message in expected_messages(stored_files(folder)):
        for line_no, label, occurrence, seg in plain.segment_rows(message):
            want.append((path, float(no), float(line_no), label, float(occurrence), seg))
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_explode_fields(spark, folder):
    got = spark_rows(catalog.explode_fields(spark, f"{data_root()}/{folder}"))[1]
    want = []
    for path, no, message in expected_messages(stored_files(folder)):
        for label, occurrence, position, value in plain.field_rows(message):
            want.append((path, float(no), label, float(occurrence), float(position), value))
    assert len(got) == len(want)
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_select_fixed_fields(spark, folder):
    df = catalog.select_fixed_fields(spark, f"{data_root()}/{folder}")
    got = {(r["path"], r["message_no"]): r.asDict(recursive=True) for r in df.collect()}
    want = expected_messages(stored_files(folder))
    assert len(got) == len(want)
    for path, no, message in want:
        row = got[(path, no)]
        fields = plain.fixed_fields(message)
        for name in plain.FIXED:
            assert row[name] == fields[name], (path, no, name)
        assert row["observations"] == fields["observations"], (path, no)


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_message_counts(spark, folder):
    got = spark_rows(catalog.file_message_counts(spark, f"{data_root()}/{folder}"))[1]
    want = []
    for f in stored_files(folder):
        msgs = plain.messages(plain.decode(f["content"]))
        if msgs:
            tokens = msgs[0].split("\n")[0].strip().split("|")
            want.append((f["path"], tokens[3] if len(tokens) > 3 else "", float(len(msgs))))
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_message_files(spark, folder):
    got = {r["path"]: r["text"] for r in catalog.scan_message_files(spark, f"{data_root()}/{folder}").collect()}
    want = {f["path"]: plain.decode(f["content"]) for f in stored_files(folder)}
    assert got == want


# Hand-made files (invented for the test): a batch wrapper, MLLP framing, a byte-order mark,
# CR and CRLF line ends, a name containing MSH, a pipe-less junk line, an OBX without field 3,
# invalid UTF-8, an empty file and a file without any header.
BATCH = (
    b"FHS|^~\\&|LIS\r\nBHS|^~\\&|LIS\r\n"
    b"\x0bMSH|^~\\&|LIS|NORTH LAB^00D0000001^CLIA|ELR|DOH|20240102083000||ORU^R01|M1|P|2.5.1\r\n"
    b"PID|1||P1||DOE^ALEX||19800101|F||2106-3^White|1 MAIN ST^^TOWN||5550100|||||A1||||N\r\n"
    b"PV1|1|O|ER\r\nORC|RE||ACC1\r\nOBR|1||ACC1\r\n"
    b"OBX|1|ST|92142-9^Influenza A||Positive|||||||||20240101230000\r\n"
    b"OBX|2|ST\r\n"
    b"OBX|3|ST|94500-6^SARS-CoV-2 RNA||Not Detected|||||||||20240101230000\t\r\n"
    b"NTE|1||cough\x1c\r\n"
    b"  MSH|^~\\&|LIS|NORTH LAB^00D0000001^CLIA|ELR|DOH|20240102090000-0700||ORU^R01|M2|P|2.5.1\n"
    b"PID|1||P2||RAMSHAW^SAM||19900202|M\n"
    b"OBX|7|ST|94500-6^SARS-CoV-2 RNA||Detected\n"
    b"\xef\xbb\xbfMSH|^~\\&|LIS|SOUTH LAB|ELR|DOH|202401031015||ORU^R01|M3|P|2.5.1\r"
    b"no delimiter on this line\r"
    b"OBX|1|CWE|94500-6^SARS-CoV-2 RNA||260373001^Detected^SCT|||||||||20240103080000\r"
    b"BTS|3\r\nFTS|1\r\n"
)
ODD_FILES = [
    ("/drop/a/batch.hl7", BATCH),
    ("/drop/b/latin.dat", b"MSH|^~\\&|LIS|CAF\xe9 LAB^1^CLIA|ELR|DOH|20240105||ORU|M9|P\nPID|1||X\n"),
    ("/drop/c/empty", b""),
    ("/drop/Manual Uploads/none.txt", b"just a note\nwithout any header\n"),
]


@pytest.fixture(scope="module")
def odd_drop(spark):
    when = dt.datetime(2024, 1, 4)
    rows = [(p, when, len(c), bytearray(c)) for p, c in ODD_FILES]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_hand_made_messages(spark, odd_drop):
    got = shred.select_fixed_fields(shred.split_batches(odd_drop)).collect()
    by_id = {r["MSH_1_9"]: r for r in got}
    assert sorted(by_id) == ["M1", "M2", "M3", "M9"]
    assert by_id["M1"]["PID_1_5"] == "DOE^ALEX" and by_id["M1"]["PID_1_22"] == "N"
    assert [o["obx_num"] for o in by_id["M1"]["observations"]] == [1, 3]
    assert by_id["M1"]["observations"][1]["observed_at"] == "20240101230000"
    assert by_id["M1"]["NTE_1_3"] == "cough"
    assert by_id["M2"]["PID_1_5"] == "RAMSHAW^SAM" and by_id["M2"]["PID_1_22"] == ""
    assert [o["obx_num"] for o in by_id["M2"]["observations"]] == [1]
    assert by_id["M2"]["observations"][0]["observed_at"] is None
    assert by_id["M3"]["MSH_1_3"] == "SOUTH LAB" and by_id["M3"]["MSH_1_6"] == "202401031015"
    assert by_id["M9"]["MSH_1_3"] == "CAF� LAB^1^CLIA"
    for path, content in ODD_FILES:
        want = plain.messages(plain.decode(content))
        have = sorted(r["message"] for r in shred.split_batches(odd_drop).where(f"path = '{path}'").collect())
        assert have == sorted(want), path


def test_hand_made_anywhere_mode_adds_phantom(spark, odd_drop):
    pieces = shred.split_batches(odd_drop, boundary="anywhere").where("path = '/drop/a/batch.hl7'").collect()
    assert len(pieces) == 4
    assert any(p["message"].startswith("MSHAW^SAM") for p in pieces)


def test_hand_made_quarantine(spark, odd_drop):
    errors = fsrc.ingest_errors(odd_drop).collect()
    assert [e["file_path"] for e in errors] == ["/drop/b/latin.dat"]
    assert errors[0]["error_message"]


def test_a_pivot_looks_each_segment_up_once(spark):
    """However many fields a segment has, and with labels that hold the separator."""
    rows = [("a", 1, "MSH|^~|x||z\nZ_1|p|q\nZ_1||r\nZ|s"), ("b", 1, "MSH|^~\n")]
    messages = spark.createDataFrame(rows, "path string, message_no int, message string")
    wanted = ["MSH_1_0", "MSH_1_2", "MSH_1_3", "MSH_1_4", "Z_1_2_0", "Z_1_2_2", "Z_1_1", "MSH_01_2", "MSH"]
    wide = shred.pivot_fields(messages, wanted)
    first, second = sorted(wide.collect())
    assert first[2:] == ("1", "x", "", "z", "2", "r", "s", None, None)
    assert second[2:] == ("1",) + (None,) * 8
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"#\d+\[[^\]]*[A-Z][^\]]*\]", plan)) == 3


def test_strip_removes_what_python_strips(spark):
    characters = [chr(i) for i in range(0x3100) if i]
    frame = spark.createDataFrame([(f"{c} a{c}b{c}",) for c in characters], "s string")
    row = frame.select("s", strip(F.col("s")).alias("both"), rstrip(F.col("s")).alias("right")).collect()
    assert all(r.both == r.s.strip() and r.right == r.s.rstrip() for r in row)
