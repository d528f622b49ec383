"""Reading a real folder tree of message files, CSV lookups and reports, and the round trip
from stored messages to HL7 text and back."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from compare import spark_rows
from conftest import data_root
from elrwatch.operators import shred
from elrwatch.plans import catalog, reports
from elrwatch.schema import FIXED_FIELDS
from elrwatch.sources import files as fsrc
from elrwatch.sources import sinks, tables


def test_read_file_drop_from_folder_tree(spark):
    root = tempfile.mkdtemp(prefix="drop-")
    stored = pq.read_table(f"{data_root()}/sf0.001/message_files.parquet").to_pylist()
    written = {}
    for i, f in enumerate(stored):
        name = os.path.basename(f["path"])
        if name.startswith(("_", ".")):
            continue
        folder = os.path.join(root, "inbound", f"s{i % 5}", "Manual Uploads" if "Manual Uploads" in f["path"] else "2024")
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, f"{i}-{name}")
        with open(path, "wb") as handle:
            handle.write(f["content"])
        written[path] = f["content"]
    drop = fsrc.read_file_drop(spark, root)
    got = {r["path"].removeprefix("file:"): (r["length"], r["text"]) for r in fsrc.scan_message_files(drop).collect()}
    assert set(got) == set(written)
    for path, content in written.items():
        assert got[path][0] == len(content)
    # Files modified now are kept by a window ending now, and dropped by one ending a day ago.
    now = dt.datetime.now()
    assert fsrc.filter_recent_files(drop, now, 1).count() == len(written)
    assert fsrc.read_file_drop(spark, root, modified_after=now + dt.timedelta(hours=1)).count() == 0
    manual = fsrc.exclude_paths(drop).count()
    assert manual == sum(1 for p in written if "Manual Uploads" not in p)


def test_facility_csv_is_cleaned(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "facility_list.csv")
    # Invented lookup rows: repeats, an alias, a missing CLIA, an 'NA' clean name, padding.
    with open(path, "w") as handle:
        handle.write(
            "facility_name,CLIA,clean_facility_name\n"
            "NORTH LAB,00D0000001,North Hospital\n"
            "NORTH LAB,00D0000001,North Hospital\n"
            "N. LAB,00D0000001,North Hospital\n"
            "SOUTH LAB,,South Clinic\n"
            "EAST LAB,00D0000003,NA\n"
            "  IDLE LAB ,00D0000004,Idle Clinic  \n"
        )
    rows = [tuple(r) for r in tables.read_facility_csv(spark, path).collect()]
    assert rows == [
        ("NORTH LAB", "00D0000001", "North Hospital"),
        ("NORTH LAB", "00D0000001", "North Hospital"),
        ("N. LAB", "00D0000001", "North Hospital"),
        ("SOUTH LAB", None, "South Clinic"),
        ("EAST LAB", "00D0000003", None),
        ("IDLE LAB", "00D0000004", "Idle Clinic"),
    ]


def test_report_csv_round_trip(spark):
    root = f"{data_root()}/sf0.001"
    report = catalog.facility_volume_report(spark, root)
    out = tempfile.mkdtemp(prefix="report-") + "/facility_volume"
    sinks.write_report_csv(report, out, null_value="")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in report.schema.fields)
    back = sinks.read_report_csv(spark, out, schema, null_value="")
    assert spark_rows(back)[1] == spark_rows(report)[1]
    first = open(sorted(p for p in (os.path.join(out, n) for n in os.listdir(out)) if p.endswith(".csv"))[0]).readline()
    assert first.strip() == ",".join(reports.FACILITY_REPORT_COLUMNS)


def test_write_reports_summary(spark):
    summary = {r["report"]: r["rows"] for r in catalog.write_reports(spark, f"{data_root()}/sf0.001").collect()}
    assert summary["facility_volume"] == catalog.facility_volume_report(spark, f"{data_root()}/sf0.001").count()
    assert summary["data_quality"] % 12 == 0
    assert summary["condition_volume"] == 274


def render(row: dict) -> str:
    """HL7 text for a stored row whose fields carry no separators and whose observations are
    numbered 1, 2, ... (the layout the shredder produces)."""
    def segment(label, positions):
        width = max(positions) if positions else 0
        tokens = [positions.get(k, "") for k in range(1, width + 1)]
        return "|".join([label, *tokens])

    by_label: dict[str, dict[int, str]] = {}
    for name in FIXED_FIELDS:
        label, _, position = name.split("_")
        by_label.setdefault(label, {})[int(position)] = row[name]
    lines = [segment("MSH", by_label.pop("MSH"))]
    lines += [segment(label, fields) for label, fields in by_label.items()]
    for o in row["observations"]:
        fields = {3: o["test"]}
        if o["result"] is not None:
            fields[5] = o["result"]
        if o["observed_at"] is not None:
            fields[14] = o["observed_at"]
        lines.append(segment("OBX", fields))
    return "\n".join(lines)


def renderable(row: dict) -> bool:
    """Rows the text layout can carry: no NULL fixed field, no separator, line end or edge
    white space inside a value, observations numbered 1..k, and no time without a result."""
    values = [row[n] for n in FIXED_FIELDS]
    obs = row["observations"]
    texts = values + [o[k] for o in obs for k in ("test", "result", "observed_at")]
    if any(v is None for v in values):
        return False
    if any(t is not None and ("|" in t or "\n" in t or "\r" in t or t != t.strip()) for t in texts):
        return False
    if [o["obx_num"] for o in obs] != list(range(1, len(obs) + 1)):
        return False
    return all(not (o["result"] is None and o["observed_at"] is not None) for o in obs)


def test_render_then_shred_is_identity(spark):
    rows = [r for r in pq.read_table(f"{data_root()}/odd/lab_messages.parquet").to_pylist() if renderable(r)]
    assert len(rows) > 1000
    files = [(f"/render/{i}.hl7", dt.datetime(2024, 6, 1), 0, bytearray(render(r).encode())) for i, r in enumerate(rows)]
    drop = spark.createDataFrame(files, "path string, modified_at timestamp, length bigint, content binary")
    shredded = shred.shred_files(drop).drop("path", "message_no")
    want = spark.createDataFrame(rows, shredded.schema)
    assert shredded.exceptAll(want).count() == 0 and want.exceptAll(shredded).count() == 0


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.sampled_from(["MSH", "PID", "OBX", "NTE", "ZZZ"]), min_size=1, max_size=8),
    st.sampled_from(["\n", "\r\n", "\r"]),
    st.text(alphabet="ab ^|\t", max_size=6),
)
def test_segments_number_each_label(spark, labels, newline, filler):
    message = newline.join(f"{label}|{filler}|x" for label in labels)
    text = "MSH|^~\\&|X" + newline + message
    drop = spark.createDataFrame([("p", text)], "path string, text string")
    got = shred.explode_segments(shred.split_batches(drop)).orderBy("message_no", "line_no").collect()
    seen: dict[tuple, int] = {}
    for row in got:
        key = (row["message_no"], row["label"])
        seen[key] = seen.get(key, 0) + 1
        assert row["occurrence"] == seen[key]
        assert "|" in row["segment"] and row["segment"] == row["segment"].strip()


def test_written_quarantine_and_report_equal_what_was_computed(spark):
    from elrwatch.plans import catalog, reports
    from elrwatch.sources import files as fsrc

    root = f"{data_root()}/odd"
    computed = fsrc.ingest_errors(tables.read_message_files(spark, root), tables.read_file_manifest(spark, root))
    written = catalog.ingest_errors(spark, root)
    assert written.count() == computed.count() > 0
    assert written.exceptAll(computed).count() == 0

    lookup = tables.clean_facility_list(tables.read_facility_table(spark, root))
    report = reports.facility_volume_report(tables.read_message_table(spark, root), lookup)
    back = catalog.facility_volume_report(spark, root)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in report.schema]
    assert back.exceptAll(report).count() == 0 and report.exceptAll(back).count() == 0
    rows = back.select("clean_facility_name", "date").collect()
    assert rows == sorted(rows, key=lambda r: (r[0], r[1]))


def test_report_csv_keeps_text_exactly(spark, tmp_path):
    # Made-up labels with edge spaces, a comma, a quote and a line break.
    rows = [(" lead", "trail ", 'a,"b"'), ("two\nlines", None, "")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = sinks.write_report_csv(df, str(tmp_path / "report"), null_value="NA")
    back = sinks.read_report_csv(spark, path, "a string, b string, c string", null_value="NA")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
