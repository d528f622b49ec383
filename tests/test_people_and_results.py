"""Cases, corrections and interval joins on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from conftest import data_root
from elrwatch.functions.rules import Rule
from elrwatch.operators import anomaly, long_series
from elrwatch.operators import messages as msg
from elrwatch.operators import patients, series
from elrwatch.plans import catalog, reports
from elrwatch.schema import FIXED_FIELDS, MESSAGE_SCHEMA
from elrwatch.sources import tables
from elrwatch.sources.store import MessageStore
from test_restarts import plain_messages


def message(time="20240101", name="Doe^Ann", born="19800101", observations=(("flu", "positive"),), **fields):
    values = {"MSH_1_6": time, "PID_1_5": name, "PID_1_7": born, **fields}
    own = [(i, test, result, time) for i, (test, result) in enumerate(observations, 1)]
    return (*[values.get(field, "") for field in FIXED_FIELDS], own)


def test_a_case_ends_by_its_first_day_not_by_a_gap(spark):
    first = dt.date(2023, 1, 1)
    days = [0, 40, 80, 90, 91, 130, 181, 182, 400]
    rows = [message(f"{first + dt.timedelta(days=day):%Y%m%d}1200", name=" doe ^ANN^X") for day in days * 2]
    rows += [message(name="^Ann"), message(born=""), message(time="bad"), message(name="doe"), message(observations=[("flu", "negative")])]
    random.Random(1).shuffle(rows)
    positives = patients.positive_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA), [Rule("Flu ", "flu", "positive")])
    cases = sorted(((r.first_date - first).days, (r.last_date - first).days, r.positive_days) for r in patients.condition_cases(positives).collect())
    assert cases == [(0, 90, 4), (91, 181, 3), (182, 182, 1), (400, 400, 1)]
    assert positives.where(~patients.is_assignable()).count() == 4


def test_a_file_sent_again_does_not_undo_a_correction(spark):
    key = ("LAB", "A1", 1, "glucose")
    at = lambda day: dt.datetime(2024, 6, day)
    rows = [
        (*key, "5.1", (at(1), "b", 1)),
        (*key, "5.7", (at(2), "c", 1)),
        (*key, "5.1", (at(3), "b again", 1)),
        ("LAB", "A2", 1, "glucose", None, (at(1), "b", 2)),
        ("LAB", "A2", 1, "glucose", "4", (at(1), "b", 1)),
        ("LAB", "A3", 1, "glucose", "4", (at(1), "b", 2)),
        ("LAB", "A3", 1, "glucose", "", (at(1), "B", 3)),
    ]
    schema = "MSH_1_3 string, OBR_1_3 string, obx_num int, test string, result string, seen struct<modified_at:timestamp_ntz,path:string,message_no:int>"
    got = {r.OBR_1_3: (r.first_result, r.result, r.versions, r.changed_at) for r in msg.current_results(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"A1": ("5.1", "5.7", 2, at(2)), "A2": ("4", None, 2, at(1)), "A3": ("", "4", 2, at(1))}


def test_current_results_equal_a_plain_replay_of_the_drop(spark, tmp_path):
    root = f"{data_root()}/sf0.001"
    files = [f for f in tables.read_message_files(spark, root).collect() if "Manual Uploads" not in f.path]
    seen: dict[tuple, list] = {}
    for file in sorted(files, key=lambda f: (f.modified_at, f.path)):
        for row in plain_messages([file]):
            sender, accession = row[FIXED_FIELDS.index("MSH_1_3")], row[FIXED_FIELDS.index("OBR_1_3")]
            for number, test, result, _ in row[-1]:
                versions = seen.setdefault((sender, accession, number, test), [])
                if result not in [version for version, _ in versions]:
                    versions.append((result, file.modified_at))
    expected = {key: (v[0][0], v[-1][0], len(v), v[-1][1]) for key, v in seen.items() if key[1]}
    got = catalog.current_results(spark, root, out=str(tmp_path))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()} == expected
    aside = spark.read.parquet(f"{tmp_path}/results_without_accession")
    assert aside.select("MSH_1_3", "obx_num", "test").distinct().count() == len([k for k in seen if not k[1]])


def test_details_come_from_most_messages_then_by_code_point(spark):
    source = [message(time=str(i), PID_1_8=sex, PID_1_13=phone) for i, (sex, phone) in enumerate([("M", "b"), ("F", "a"), ("F", ""), ("", "b"), ("U", "a")])]
    source += [source[0], source[0], message(name="Doe", PID_1_8="X")]
    stored = spark.createDataFrame([message(PID_1_11="Elm St"), message(PID_1_8="M"), message(name="Doe"), message(name=None)], MESSAGE_SCHEMA)
    got = patients.fill_patient_details(stored, spark.createDataFrame(source, MESSAGE_SCHEMA)).collect()
    rows = sorted((r.PID_1_5 or "", r.PID_1_8, r.PID_1_13, r.PID_1_11, r.filled) for r in got)
    assert rows == [
        ("", "", "", "", []),
        ("Doe", "", "", "", []),
        ("Doe^Ann", "F", "a", "Elm St", ["PID_1_8", "PID_1_13"]),
        ("Doe^Ann", "M", "a", "", ["PID_1_13"]),
    ]


def test_interval_join_equals_comparing_all(spark):
    rng, first = random.Random(3), dt.date(2023, 12, 20)
    day = lambda: first + dt.timedelta(days=rng.randrange(60))
    points = [(i, rng.choice("ab"), day()) for i in range(200)] + [(200, "a", None)]
    spans = [(i, rng.choice("abc"), *sorted((day(), day()))) for i in range(40)]
    joined = series.interval_join(
        spark.createDataFrame(points, "p int, k string, at date"), spark.createDataFrame(spans, "i int, k string, a date, b date"), ["k"], "at", "a", "b"
    )
    expected = [(p, i) for p, k, at in points for i, own, a, b in spans if at and k == own and a <= at <= b]
    assert sorted((r.p, r.i) for r in joined.collect()) == sorted(expected)
    assert "CartesianProduct" not in joined._jdf.queryExecution().executedPlan().toString()


def test_long_series_are_averaged_in_parts(spark):
    rng = random.Random(5)
    rows = [(key, i, rng.uniform(-3, 40)) for key, size in [("a", 5000), ("b", 9), ("c", 10), (None, 300)] for i in range(size)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "k string, i int, x double")
    for n in (1, 10, 700):
        got = {(r.k, r.i): r.average for r in long_series.long_ewma(frame, ["k"], ["i"], "x", n, "average", parts=23).collect()}
        assert len(got) == len(rows)
        for key in ("a", "b", "c", None):
            values = np.array([x for _, _, x in sorted((r for r in rows if r[0] == key), key=lambda r: r[1])])
            own = np.array([got[key, i] for i in range(len(values))], float)
            assert np.allclose(own, anomaly.ewma_values(values, n), rtol=1e-9, equal_nan=True)


def test_lag_trend_of_the_stored_messages(spark):
    got = catalog.reporting_lag_trend(spark, f"{data_root()}/sf0.001").toPandas()
    weekly = catalog.facility_lag_percentiles(spark, f"{data_root()}/sf0.001").toPandas()
    assert len(got) == weekly.timed.sum() > 0
    for _, own in got.groupby("clean_facility_name"):
        own = own.sort_values(["message_time", "message"])
        expected = anomaly.ewma_values(own.lag_hours.to_numpy(), 100)
        assert np.allclose(own.lag_trend.to_numpy(float), expected, equal_nan=True)


def test_revisions_compare_with_the_last_report(spark, tmp_path):
    root, work = f"{data_root()}/sf0.001", str(tmp_path / "revisions")
    columns = ["clean_facility_name", "date", "count", "alert"]
    old = {tuple(r)[:2]: tuple(r)[2:] for r in catalog.facility_volume_report(spark, root).select(columns).collect()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in catalog.report_revisions(spark, root, work).collect()}
    store = MessageStore(spark, f"{work}/messages")
    lookup = tables.clean_facility_list(tables.read_facility_table(spark, root))
    new = {tuple(r)[:2]: tuple(r)[2:] for r in reports.facility_volume_report(store.read(), lookup).select(columns).collect()}
    expected = {}
    for key, (count, alert) in new.items():
        if old.get(key) != (count, alert):
            before = old.get(key, (None, None))
            expected[key] = (before[0], count, before[1], alert)
    assert found == expected != {}
    assert catalog.report_revisions(spark, root, work).isEmpty()
