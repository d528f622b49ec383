"""Loading whole folder trees, and replaying the daily loads of a drop."""

from __future__ import annotations

import datetime as dt
import os
import time

from conftest import data_root
from elrwatch.plans import catalog, ingest
from elrwatch.sources import files as fsrc
from elrwatch.sources import folder, tables
from elrwatch.sources.store import MessageStore
from test_restarts import as_tuples, plain_messages

# Made-up files: hidden names, deep and empty folders, and damaged content.
TREE = {
    "a.hl7": b"MSH|^|x|one\rPID|1\rMSH|^|x|two\r",
    "_b": b"MSH|^|x|hidden",
    ".c/_d/e.txt": b"MSH|^|x|deep",
    "in/Manual Uploads/f.hl7": b"MSH|^|x|by hand",
    "in/empty": b"",
    "in/junk.dat": b"no message here \xff",
    "in/bad.hl7": b"MSH|^|x|caf\xe9",
    "in/copy.hl7": b"MSH|^|x|deep",
}


def test_every_file_of_a_tree_is_accounted_for(spark, tmp_path):
    root = tmp_path / "Manual Uploads of today"
    for name, content in TREE.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    (root / "nothing/in/here").mkdir(parents=True)
    store = MessageStore(spark, f"{tmp_path}/messages")
    account = ingest.load_folder(store, str(root), f"{tmp_path}/staged").collect()
    assert sorted(map(tuple, account)) == sorted(
        (f"/{name}", len(TREE[name]), messages, status)
        for name, messages, status in [
            ("a.hl7", 2, "loaded"),
            ("_b", 1, "loaded"),
            (".c/_d/e.txt", 1, "loaded"),
            ("in/Manual Uploads/f.hl7", 0, "excluded"),
            ("in/empty", 0, "no message"),
            ("in/junk.dat", 0, "no message"),
            ("in/bad.hl7", 1, "damaged"),
            ("in/copy.hl7", 1, "loaded"),
        ]
    )
    assert sorted(r.MSH_1_3 for r in store.read().collect()) == ["caf\ufffd", "deep", "hidden", "one", "two"]
    assert {r.file_path for r in store.read_errors().collect()} == {"/in/junk.dat", "/in/bad.hl7"}


def test_listing_takes_a_uri_and_keeps_times(spark, tmp_path):
    (tmp_path / "x").write_text("abc")
    os.utime(tmp_path / "x", (1_700_000_000, 1_700_000_000))
    listing = folder.list_files(spark, f"file://{tmp_path}")
    [row] = folder.read_contents(listing, f"file://{tmp_path}").collect()
    assert (row.path, row.length, bytes(row.content)) == (f"{tmp_path}/x", 3, b"abc")
    assert row.modified_at == dt.datetime.fromtimestamp(1_700_000_000)
    (tmp_path / "none").mkdir()
    assert folder.list_files(spark, f"{tmp_path}/none").isEmpty()


def test_daily_loads_equal_a_plain_replay_and_add_nothing_twice(spark):
    root, database = f"{data_root()}/sf0.001", f"loads_{time.time_ns()}"
    spark.sql(f"CREATE DATABASE {database}")
    stored = set(as_tuples(tables.read_message_table(spark, root).collect()))
    by_day: dict[dt.date, list] = {}
    for file in fsrc.exclude_paths(tables.read_message_files(spark, root)).selectExpr("*", "date(modified_at) AS day").collect():
        by_day.setdefault(file.day, []).append(file)
    expected, day = [], min(by_day)
    while day <= max(by_day):
        messages = plain_messages(by_day.get(day, []))
        new = set(messages) - stored
        stored |= new
        expected.append((day, len(by_day.get(day, [])), len(messages), len(new), len(stored)))
        day += dt.timedelta(days=1)
    assert sorted(map(tuple, catalog.daily_load_history(spark, root, database).collect())) == expected
    assert set(as_tuples(tables.read_named_messages(spark, f"{database}.source_data").collect())) == stored
    again = catalog.daily_load_history(spark, root, database).collect()
    assert [(r.load_date, r.files, r.messages, r.appended, r.stored) for r in again] == [(*row[:3], 0, len(stored)) for row in expected]


def test_a_replay_compares_with_the_table_once(spark, tmp_path, monkeypatch):
    # The messages are made up for the test; the second day repeats one of the first and one of the history.
    text = lambda *names: "\n".join(f"MSH|^~|a|{name}|b|c|20240601" for name in names).encode()
    at = lambda day: dt.datetime(2024, 6, day, 12, tzinfo=dt.timezone.utc)
    rows = [("p", at(1), 1, text("one", "two")), ("q", at(2), 1, text("two", "old", "three")), ("r", at(4), 1, text("three"))]
    files = spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")
    history = ingest.shred_to_messages(spark.createDataFrame([("h", text("old"))], "path string, content binary"))
    table, calls = MessageStore(spark, f"{tmp_path}/messages"), []
    compare = MessageStore.stored_digests
    monkeypatch.setattr(MessageStore, "stored_digests", lambda self, touched: calls.append(1) or compare(self, touched))
    report = ingest.load_by_day(table, files, history, f"{tmp_path}/work").collect()
    assert [(r.load_date.day, r.files, r.messages, r.appended, r.stored) for r in sorted(report)] == [
        (1, 1, 2, 2, 3), (2, 1, 3, 1, 4), (3, 0, 0, 0, 4), (4, 1, 1, 0, 4)
    ]
    assert len(calls) == 1
