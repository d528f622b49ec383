"""Loads and streams that are stopped, run again, or run in another time zone."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
import time

import pytest
from pyspark.sql import functions as F

import plain_shredder as plain
from compare import rows_of, spark_rows
from conftest import data_root
from elrwatch.functions.rules import Rule
from elrwatch.operators import conditions, shred
from elrwatch.plans import catalog, ingest
from elrwatch.schema import MESSAGE_COLUMNS
from elrwatch.sources import files as fsrc
from elrwatch.sources import store, tables
from elrwatch.sources.sinks import read_report_csv, write_report_csv
from elrwatch.streaming import jobs as streams


def same_rows(left, right):
    return spark_rows(left.select(*MESSAGE_COLUMNS))[1] == spark_rows(right.select(*MESSAGE_COLUMNS))[1]


def plain_messages(files):
    """Stored-layout tuples of every message in ``files`` (rows with content), by plain Python."""
    rows = []
    for file in files:
        for message in plain.messages(plain.decode(bytes(file.content))):
            fields = plain.fixed_fields(message)
            observations = [tuple(o[k] for k in ("obx_num", "test", "result", "observed_at")) for o in fields["observations"]]
            rows.append((*[fields[c] for c in MESSAGE_COLUMNS[:-1]], tuple(observations)))
    return rows


def as_tuples(rows):
    return [(*row[:-1], tuple(tuple(o) for o in row[-1])) if row[-1] is not None else tuple(row) for row in map(tuple, rows)]


@pytest.mark.parametrize("job", ["backfill_message_files", "ingest_message_files", "migrate_legacy_messages"])
def test_first_load_stopped_while_writing(spark, tmp_path, job):
    root, run = f"{data_root()}/sf0.001", getattr(catalog, job)
    clean = run(spark, root, target=f"{tmp_path}/clean")
    os.makedirs(f"{tmp_path}/stopped/_temporary/0")
    assert same_rows(run(spark, root, target=f"{tmp_path}/stopped"), clean)


def test_daily_load_equals_plain_python_and_appends(spark, tmp_path):
    root, target = f"{data_root()}/sf0.001", f"{tmp_path}/messages"
    loaded = catalog.ingest_message_files(spark, root, target=target)
    files = tables.read_message_files(spark, root).collect()
    newest = max(f.modified_at for f in files)
    recent = [f for f in files if f.modified_at >= newest - dt.timedelta(hours=24) and "Manual Uploads" not in f.path]
    history = as_tuples(tables.read_message_table(spark, root).collect())
    assert rows_of(as_tuples(loaded.collect())) == rows_of(list(set(history) | set(plain_messages(recent))))

    def written():
        return {f"{d}/{n}": os.stat(f"{d}/{n}").st_mtime_ns for d, _, names in os.walk(target) for n in names if n.endswith(".parquet")}

    before, rows = written(), loaded.count()
    backfilled = catalog.backfill_message_files(spark, root, target=target)
    after = written()
    assert backfilled.count() > rows
    assert before.items() <= after.items()


def test_monitoring_run_reports_on_the_loaded_table(spark, tmp_path):
    root, work = f"{data_root()}/sf0.001", str(tmp_path / "daily")
    first = {row.report: row for row in catalog.daily_monitoring_run(spark, root, work=work).collect()}
    with_names = tables.clean_facility_list(tables.read_facility_table(spark, root)).where("clean_facility_name IS NOT NULL")
    stored = store.MessageStore(spark, f"{work}/messages").read()
    sender = F.split("MSH_1_3", r"\^")
    senders = stored.select(F.get(sender, 0).alias("n"), F.get(sender, 1).alias("c")).distinct().collect()
    listed = {(r.facility_name, r.CLIA): r.clean_facility_name for r in with_names.distinct().collect()}
    names = {listed[tuple(s)] for s in senders if tuple(s) in listed}
    assert first["facility_volume"].rows == 274 * len(names)
    assert first["condition_volume"].rows == 274
    again = {row.report: row.rows for row in catalog.daily_monitoring_run(spark, root, work=work).collect()}
    assert again == {name: row.rows for name, row in first.items()}


def test_streams_go_on_in_the_same_folder(spark, tmp_path):
    root, work = f"{data_root()}/sf0.001", str(tmp_path / "stream")
    first = catalog.stream_message_ingest(spark, root, work=work)
    rows = first.count()
    batches = os.listdir(f"{work}/checkpoint/commits")
    assert catalog.stream_message_ingest(spark, root, work=work).count() == rows
    assert os.listdir(f"{work}/checkpoint/commits") == batches


def test_stream_sources_ignore_neighbouring_tables(spark, tmp_path):
    for table in ("lab_messages", "message_files", "facility_list"):
        os.symlink(f"{data_root()}/sf0.001/{table}.parquet", tmp_path / f"{table}.parquet")
    expected = {name: spark_rows(getattr(catalog, name)(spark, str(tmp_path))) for name in ("stream_condition_counts", "stream_ingest_errors")}
    for table in ("lab_messages", "message_files"):
        os.symlink(f"{data_root()}/sf0.001/{table}.parquet", tmp_path / f"{table}.parquet_old")
    for name, rows in expected.items():
        assert spark_rows(getattr(catalog, name)(spark, str(tmp_path))) == rows


def test_quarantine_stream_lists_undecodable_files(spark):
    root, bad = f"{data_root()}/sf0.01", set()
    for file in tables.read_message_files(spark, root).collect():
        try:
            bytes(file.content).decode("utf-8")
        except UnicodeDecodeError:
            bad.add(file.path)
    got = catalog.stream_ingest_errors(spark, root).collect()
    assert len(got) == len(bad) > 0
    assert {row.file_path for row in got} == bad


def test_counts_survive_a_stop_between_writing_and_finishing_a_batch(spark, tmp_path, monkeypatch):
    root = f"{data_root()}/odd"
    lookup = tables.clean_facility_list(tables.read_facility_table(spark, root))
    drop = tmp_path / "drop"
    tables.read_message_table(spark, root).repartition(2).write.parquet(str(drop))
    kept = store.MessageStore(spark, f"{tmp_path}/messages")

    def run():
        stream = streams.read_message_stream(spark, str(drop), max_files=1)
        return streams.stream_daily_counts(stream, lookup, kept, f"{tmp_path}/counts", f"{tmp_path}/checkpoint")

    append, calls = store.MessageStore.append_unseen, []

    def stop_in_second_batch(self, new):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        append(self, new)

    monkeypatch.setattr(store.MessageStore, "append_unseen", stop_in_second_batch)
    with pytest.raises(Exception, match="stopped"):
        run()
    batch = catalog.facility_daily_counts(spark, root).where(F.col("date").isNotNull())
    assert spark_rows(run()) == spark_rows(batch.select("clean_facility_name", "date", "count"))


def test_file_window_does_not_depend_on_the_time_zone(spark, monkeypatch):
    root, found = f"{data_root()}/sf0.01", []
    for zone in ("UTC", "America/Denver"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        files = tables.read_message_files(spark, root)
        found.append((catalog.recent_files(spark, root).count(), ingest.eligible_files(files).count(), fsrc.latest_modification(files)))
    monkeypatch.undo()
    time.tzset()
    assert found[0] == found[1]


def test_many_addresses_and_rules(spark):
    text = "MSH|a\n" + "\n".join(f"Z{i}|x" for i in range(5100))
    messages = spark.createDataFrame([("p", 1, text)], "path string, message_no int, message string")
    assert len(shred.field_addresses(messages)) == 2 * 5101
    rules = spark.range(10_050).select(F.col("id").cast("string").alias("condition"), F.lit("t").alias("test_pattern"), F.lit("r").alias("result_pattern"))
    assert len(conditions.load_rules(rules)) == 10_050
    assert conditions.load_rules(rules.where("condition = '7'")) == [Rule("7", "t", "r")]


def test_pivot_equals_plain_python(spark):
    root = f"{data_root()}/sf0.001"
    expected = {}
    for file in tables.read_message_files(spark, root).collect():
        for number, message in enumerate(plain.messages(plain.decode(bytes(file.content))), 1):
            expected[file.path, number] = {f"{l}_{o}_{p}": value for l, o, p, value in plain.field_rows(message)}
    got = {}
    for row in catalog.pivot_fields(spark, root).collect():
        values = row.asDict()
        message = values.pop("path"), values.pop("message_no")
        got[message] = {k: v for k, v in values.items() if v is not None}
    assert got == expected


def test_report_quotes_are_doubled(spark, tmp_path):
    rows = [('St. "X", Hosp', 1), ('"', 2), ("two\nlines", 3), ("back\\slash", 4)]
    report = spark.createDataFrame(rows, "name string, n int").coalesce(1)
    path = write_report_csv(report, f"{tmp_path}/report")
    [part] = [n for n in os.listdir(path) if n.endswith(".csv")]
    with open(f"{path}/{part}", newline="") as file:
        assert [tuple(r) for r in csv.reader(file)][1:] == [(name, str(n)) for name, n in rows]
    assert sorted(map(tuple, read_report_csv(spark, path, report.schema).collect())) == sorted(rows)


def test_named_table_takes_new_messages_only(spark, tmp_path):
    rows = tables.read_message_table(spark, f"{data_root()}/odd")
    name = f"messages_{time.time_ns()}"
    named = store.MessageStore(spark, f"{tmp_path}/named", name=name)
    first = named.append_new(rows.limit(50))
    assert named.append_new(rows) == rows.distinct().count() - first
    assert named.append_new(rows) == 0
    assert same_rows(tables.read_named_messages(spark, name), rows.distinct())
    spark.sql(f"DROP TABLE {name}")


def test_a_load_reads_only_digests_of_the_days_it_touches(spark, tmp_path):
    rows = tables.read_message_table(spark, f"{data_root()}/sf0.001")
    kept = store.MessageStore(spark, f"{tmp_path}/messages")
    kept.rewrite_from(rows)
    digests = kept.stored_digests([("202402", "20240203"), ("202402", "20240205")])
    assert digests.count() == rows.distinct().where("substring(MSH_1_6, 1, 8) IN ('20240203', '20240205')").count() > 0
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<msg_day:string,digest:binary>" in plan
    assert re.search(r"PartitionFilters: \[[^]]*msg_part[^]]* 202402", plan) and "PushedFilters: [In(msg_day" in plan


def test_counts_keep_no_message_text(spark, tmp_path):
    catalog.stream_daily_counts(spark, f"{data_root()}/sf0.001", work=str(tmp_path / "counts")).collect()
    stored = spark.read.parquet(f"{tmp_path}/counts/counted_messages")
    assert set(stored.columns) == {"msg_day", "digest", "msg_part"}
    assert stored.count() == tables.read_message_table(spark, f"{data_root()}/sf0.001").distinct().count()


def test_files_that_spark_skips_are_named(spark, tmp_path):
    for name in ("a.hl7", "_b.hl7", "in/.c.txt", "_d/e.hl7", "in/f_g.dat"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("MSH|^~")
    loaded = {row.path.removeprefix(f"file:{tmp_path}/") for row in fsrc.read_file_drop(spark, str(tmp_path)).collect()}
    skipped = {row.file_path.removeprefix(f"{tmp_path}/") for row in fsrc.skipped_files(spark, str(tmp_path)).collect()}
    assert loaded == {"a.hl7", "in/f_g.dat"}
    assert skipped == {"_b.hl7", "in/.c.txt", "_d/e.hl7"}
