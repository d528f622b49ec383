"""The volume model on a hand-worked series, and the loads and streams on small inputs:
a second load adds nothing, a stream restarted with new files equals the batch load."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from elrwatch.operators import anomaly
from elrwatch.plans import catalog, ingest, reports
from elrwatch.schema import MESSAGE_COLUMNS
from elrwatch.sources import tables
from elrwatch.sources.store import MessageStore
from elrwatch.streaming import jobs as streams

SERIES = [4, 6, 5, 0, 5, 7, 3, 5, 6, 9, 5, 6, 4, 5, 30, 0, 5]
# Worked by hand from the definition: (day, ewma_pred, difference, percent_difference,
# upper_bound, alert) for days 10-17.
WORKED = [
    (10, 5.000, 4.000, 80.000, 21.185, 0),
    (11, 5.000, 0.000, 0.000, 21.185, 0),
    (12, 5.182, 0.818, 15.785, 21.367, 0),
    (13, 4.967, -0.967, -19.468, 21.152, 0),
    (14, 4.973, 0.027, 0.543, 21.158, 0),
    (15, 9.523, 20.477, 215.027, 25.708, 2),
    (16, 7.792, -7.792, -100.000, 23.977, 1),
    (17, 7.284, -2.284, -31.356, 23.469, 0),
]


@pytest.fixture(scope="module")
def series(spark):
    start = dt.date(2024, 1, 1)
    rows = [("F", start + dt.timedelta(days=i), c) for i, c in enumerate(SERIES)]
    return spark.createDataFrame(rows, "clean_facility_name string, date date, count bigint")


def test_rounded_report_on_worked_series(spark, series):
    modelled = anomaly.ewma(series, ["clean_facility_name"])
    report = anomaly.volume_statistics(modelled, ["clean_facility_name"], digits=3)
    rows = sorted(report.collect(), key=lambda r: r["date"])
    for day, row in enumerate(rows, start=1):
        assert row["standard_deviation"] == pytest.approx(8.258)
        if day < 10:
            assert row["ewma_pred"] is None and row["upper_bound"] is None
            assert row["alert"] == (1 if row["count"] == 0 else 0)
    for day, pred, diff, pct, bound, alert in WORKED:
        row = rows[day - 1]
        assert row["ewma_pred"] == pytest.approx(pred, abs=1e-9)
        assert row["difference"] == pytest.approx(diff, abs=1e-9)
        assert row["percent_difference"] == pytest.approx(pct, abs=1e-9)
        assert row["upper_bound"] == pytest.approx(bound, abs=1e-9)
        assert row["alert"] == alert
    metrics = anomaly.error_metrics(report).first()
    assert metrics["mae"] == pytest.approx(4.545625, abs=1e-6)
    assert metrics["mse"] == pytest.approx(62.855549, abs=1e-6)
    assert metrics["rmse"] == pytest.approx(7.928149, abs=1e-6)


def test_day_over_day_on_worked_series(spark, series):
    change = series.select(
        "date", anomaly.day_over_day_change(F.col("count"), ["clean_facility_name"]).alias("c")
    )
    values = [r["c"] for r in change.orderBy("date").collect()]
    assert values[0] is None
    assert values[14] == pytest.approx(500.0)
    assert values[15] == pytest.approx(-100.0)
    assert values[16] is None


def test_short_series_has_no_prediction(spark, series):
    short = series.where(F.col("date") < F.lit(dt.date(2024, 1, 8)))
    rows = anomaly.ewma(short, ["clean_facility_name"]).collect()
    assert len(rows) == 7 and all(r["ewma_pred"] is None for r in rows)


def test_ewma_does_not_depend_on_partitioning(spark):
    root = f"{data_root()}/sf0.001"
    filled = catalog.zero_filled_daily_counts(spark, root)
    one = reports.facility_ewma(filled.repartition(1)).collect()
    many = reports.facility_ewma(filled.repartition(16, "date")).collect()
    assert sorted(one, key=repr) == sorted(many, key=repr)


def _sorted(df):
    return sorted(df.collect(), key=repr)


def test_backfill_then_rerun_adds_nothing(spark):
    root = f"{data_root()}/sf0.001"
    store = MessageStore(spark, tempfile.mkdtemp(prefix="store-") + "/messages")
    files = tables.read_message_files(spark, root)
    history = tables.read_message_table(spark, root)
    first = ingest.backfill_message_files(store, files, history=history)
    first_rows = _sorted(first)
    expected = history.unionByName(
        ingest.shred_to_messages(files.where(~F.col("path").contains("Manual Uploads")))
    ).distinct()
    assert first.count() == expected.count()
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    again = ingest.backfill_message_files(store, files, history=history)
    assert _sorted(again) == first_rows
    errors = store.read_errors().collect()
    assert len({e["file_path"] for e in errors}) == len(errors)


def test_daily_load_window(spark):
    root = f"{data_root()}/sf0.001"
    files = tables.read_message_files(spark, root)
    as_of = dt.datetime(2024, 6, 20)
    batch = ingest.eligible_files(files, as_of=as_of, hours=24)
    paths = {r["path"] for r in batch.collect()}
    for r in files.collect():
        modified = r["modified_at"].replace(tzinfo=None)
        keep = modified >= as_of - dt.timedelta(hours=24) and "Manual Uploads" not in r["path"]
        assert (r["path"] in paths) == keep


def _write_parts(spark, root: str, folder: str) -> list[str]:
    """Split the stored file listing into three Parquet files by modification time."""
    files = tables.read_message_files(spark, root).orderBy("modified_at").collect()
    third = len(files) // 3 + 1
    parts = []
    for i in range(3):
        chunk = files[i * third : (i + 1) * third]
        path = f"{folder}/part{i}"
        spark.createDataFrame(chunk, tables.read_message_files(spark, root).schema).write.parquet(path)
        parts.append(path)
    return parts


def test_stream_restart_equals_batch(spark):
    root = f"{data_root()}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-")
    staging = f"{work}/staging"
    parts = _write_parts(spark, root, staging)
    drop = f"{work}/drop"
    os.makedirs(drop)
    store = MessageStore(spark, f"{work}/messages")
    store.rewrite_from(tables.read_message_table(spark, root))
    checkpoint = f"{work}/checkpoint"

    def arrive(i):
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                os.link(f"{parts[i]}/{name}", f"{drop}/{i}-{name}")

    arrive(0)
    streams.stream_message_ingest(streams.read_file_stream(spark, drop), store, checkpoint)
    arrive(1)
    arrive(2)
    streamed = streams.stream_message_ingest(streams.read_file_stream(spark, drop), store, checkpoint)
    replay = streams.stream_message_ingest(streams.read_file_stream(spark, drop), store, checkpoint)

    batch_store = MessageStore(spark, f"{work}/batch")
    batch = ingest.backfill_message_files(
        batch_store, tables.read_message_files(spark, root), history=tables.read_message_table(spark, root)
    )
    assert streamed.count() == batch.count() == replay.count()
    assert streamed.exceptAll(batch).count() == 0


def test_stream_daily_counts_equal_batch(spark):
    root = f"{data_root()}/odd"
    streamed = catalog.stream_daily_counts(spark, root)
    batch = catalog.facility_daily_counts(spark, root).where(F.col("date").isNotNull())
    assert _sorted(streamed) == _sorted(batch.select("clean_facility_name", "date", "count"))


def test_migration_rerun_adds_nothing(spark):
    root = f"{data_root()}/sf0.001"
    store = MessageStore(spark, tempfile.mkdtemp(prefix="migrate-") + "/messages")
    wide = tables.read_legacy_messages(spark, root)
    history = tables.read_message_table(spark, root)
    first = _sorted(ingest.migrate_legacy_messages(store, wide, history=history))
    again = _sorted(ingest.migrate_legacy_messages(store, wide, history=history))
    assert first == again


def test_widen_then_pair_round_trip(spark):
    root = f"{data_root()}/odd"
    stored = tables.read_message_table(spark, root)
    wide = catalog.widen_observations(spark, root)
    assert wide.columns[:16] == MESSAGE_COLUMNS[:16]
    back = catalog.legacy.convert_legacy(wide)
    # Widening keeps one observation per number; messages whose numbers are unique and whose
    # tests are present come back unchanged.
    unique = stored.where(
        F.size(F.array_distinct(F.transform("observations", lambda o: o["obx_num"])))
        == F.size("observations")
    )
    assert unique.exceptAll(back).count() == 0


def test_sanitized_names(spark):
    root = f"{data_root()}/sf0.001"
    wide = catalog.sanitize_columns(spark, root)
    assert all(c.replace("_", "").isalnum() for c in wide.columns)
    assert "MSH_1_3" in wide.columns and "PID_1_5" in wide.columns


def test_forecast_recovers_weekday_and_trend(spark):
    # Invented series: 20 + 1 per two days, +12 on Saturdays, -6 on Sundays.
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(70):
        day = start + dt.timedelta(days=i)
        rows.append(("F", day, 20 + i // 2 + {5: 12, 6: -6}.get(day.weekday(), 0)))
    series = spark.createDataFrame(rows, "clean_facility_name string, date date, count bigint")
    from elrwatch.operators import forecast

    out = forecast.weekday_trend_forecast(series, ["clean_facility_name"], dt.date(2024, 2, 29)).collect()
    test = [r for r in out if r["split"] == "test"]
    assert len(test) == 70 - 60
    assert max(abs(r["error"]) for r in test) < 0.6


def test_forecast_beats_flat_mean_on_held_out_days(spark):
    root = f"{data_root()}/sf0.01"
    out = catalog.volume_forecast_model(spark, root)
    held = out.where("split = 'test'")
    train_mean = out.where("split = 'train'").groupBy("clean_facility_name").agg(F.avg("count").alias("m"))
    scored = held.join(train_mean, "clean_facility_name").agg(
        F.avg(F.abs("error")).alias("model"), F.avg(F.abs(F.col("count") - F.col("m"))).alias("flat")
    ).first()
    assert scored["model"] <= scored["flat"] * 1.05


def test_stream_daily_counts_restart_with_late_rows(spark):
    root = f"{data_root()}/odd"
    work = tempfile.mkdtemp(prefix="counts-")
    rows = tables.read_message_table(spark, root)
    # A third of the rows, spread over all dates, arrives first; the rest arrive later and
    # must update days that already have counts.
    dated = rows.withColumn("_k", F.pmod(F.xxhash64(*MESSAGE_COLUMNS), F.lit(3)))
    for i in (2, 0, 1):
        dated.where(F.col("_k") == i).drop("_k").write.parquet(f"{work}/staging{i}")
    drop = f"{work}/drop"
    os.makedirs(drop)

    def arrive(i):
        for name in os.listdir(f"{work}/staging{i}"):
            if name.endswith(".parquet"):
                os.link(f"{work}/staging{i}/{name}", f"{drop}/{i}-{name}")

    store = MessageStore(spark, f"{work}/messages")
    lookup = tables.clean_facility_list(tables.read_facility_table(spark, root))
    def run():
        stream = streams.read_message_stream(spark, drop)
        return streams.stream_daily_counts(stream, lookup, store, f"{work}/counts", f"{work}/cp")

    arrive(2)
    run()
    arrive(0)
    arrive(1)
    streamed = run()
    batch = catalog.facility_daily_counts(spark, root).where(F.col("date").isNotNull())
    assert _sorted(streamed) == _sorted(batch.select("clean_facility_name", "date", "count"))
    assert _sorted(run()) == _sorted(streamed)


def test_report_on_a_kept_store_needs_no_dedupe(spark):
    root = f"{data_root()}/odd"
    store = MessageStore(spark, tempfile.mkdtemp(prefix="kept-") + "/messages")
    kept = store.rewrite_from(tables.read_message_table(spark, root))
    lookup = tables.clean_facility_list(tables.read_facility_table(spark, root))
    fast = reports.facility_volume_report(kept, lookup, distinct_input=True)
    full = reports.facility_volume_report(tables.read_message_table(spark, root), lookup)
    assert _sorted(fast) == _sorted(full)


def test_fold_and_grouped_map_agree(spark):
    filled = catalog.zero_filled_daily_counts(spark, f"{data_root()}/odd")
    fold = anomaly.ewma(filled, ["clean_facility_name"], method="fold")
    mapped = anomaly.ewma(filled, ["clean_facility_name"], method="pandas")
    assert _sorted(fold) == _sorted(mapped)


def test_grouped_map_kernels_need_only_numpy_and_pandas(tmp_path):
    """The per-series functions reach the Python workers by value, so a worker without this
    package installed can still run them."""
    import subprocess
    import sys

    from pyspark import cloudpickle

    from elrwatch.operators import forecast

    blob = tmp_path / "kernels.pkl"
    blob.write_bytes(cloudpickle.dumps((anomaly.ewma_kernel(10), forecast.forecast_kernel())))
    script = (
        "import pickle, sys, numpy as np, pandas as pd\n"
        "ewma, fit = pickle.load(open(sys.argv[1], 'rb'))\n"
        "assert 'elrwatch' not in sys.modules\n"
        "print(round(float(ewma(np.arange(12.0))[-1]), 6))\n"
        "days = pd.Series(pd.date_range('2024-01-01', periods=20))\n"
        "print(int(np.isnan(fit(days, np.ones(20), np.arange(20) < 14, days[0].date())).sum()))\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", script, str(blob)], cwd=tmp_path, env=env, capture_output=True, text=True
    )
    assert done.returncode == 0, done.stderr
    assert done.stdout.split() == [str(round(float(anomaly.ewma_values([float(i) for i in range(12)])[-1]), 6)), "0"]


def test_weeks_start_on_monday_and_only_whole_weeks_count(spark):
    from elrwatch.functions.dates import full_weeks, week_start

    assert full_weeks("2023-10-01", "2024-06-30") == (dt.date(2023, 10, 2), dt.date(2024, 6, 24))
    assert full_weeks("2024-01-01", "2024-01-07") == (dt.date(2024, 1, 1), dt.date(2024, 1, 1))
    with pytest.raises(ValueError):
        full_weeks("2024-01-02", "2024-01-07")
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(-1, 8)]
    got = spark.createDataFrame([(d,) for d in days] + [(None,)], "d date").select(
        "d", week_start(F.col("d")).alias("w")
    ).collect()
    want = {d: d - dt.timedelta(days=d.weekday()) for d in days}
    assert {r["d"]: r["w"] for r in got} == {**want, None: None}


def test_weekly_report_counts_every_message_of_its_week(spark):
    root = f"{data_root()}/sf0.01"
    messages, lookup = tables.read_message_table(spark, root), tables.clean_facility_list(
        tables.read_facility_table(spark, root)
    )
    weekly = reports.facility_volume_report_by_week(messages, lookup)
    daily = reports.zero_filled_daily_counts(reports.facility_daily_counts(messages, lookup), "2023-10-02", "2024-06-30")
    by_week = daily.groupBy("clean_facility_name").agg(F.sum("count").alias("n"))
    got = weekly.groupBy("clean_facility_name").agg(F.sum("count").alias("n"))
    assert sorted(got.collect()) == sorted(by_week.collect())
    assert weekly.select("week_start").distinct().count() == 39


def test_stream_daily_counts_replayed_batch_counts_once(spark):
    root = f"{data_root()}/odd"
    work = tempfile.mkdtemp(prefix="replay-")
    rows = tables.read_message_table(spark, root)
    halves = rows.withColumn("_k", F.pmod(F.xxhash64(*MESSAGE_COLUMNS), F.lit(2)))
    drop = f"{work}/drop"
    os.makedirs(drop)
    for i in (0, 1):
        halves.where(F.col("_k") == i).drop("_k").write.parquet(f"{work}/staging{i}")
    store = MessageStore(spark, f"{work}/messages")
    lookup = tables.clean_facility_list(tables.read_facility_table(spark, root))

    def arrive(i):
        for name in os.listdir(f"{work}/staging{i}"):
            if name.endswith(".parquet"):
                os.link(f"{work}/staging{i}/{name}", f"{drop}/{i}-{name}")

    def run():
        stream = streams.read_message_stream(spark, drop)
        return streams.stream_daily_counts(stream, lookup, store, f"{work}/counts", f"{work}/cp")

    arrive(0)
    run()
    arrive(1)
    run()
    stored = store.read().count()
    # Forget that the last batch finished, as a crash after its writes and before its commit
    # would: the next start runs that batch again with the same files.
    commits = sorted(int(n) for n in os.listdir(f"{work}/cp/commits") if n.isdigit())
    os.remove(f"{work}/cp/commits/{commits[-1]}")
    checksum = f"{work}/cp/commits/.{commits[-1]}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)
    replayed = run()
    batch = catalog.facility_daily_counts(spark, root).where(F.col("date").isNotNull())
    assert _sorted(replayed) == _sorted(batch.select("clean_facility_name", "date", "count"))
    assert store.read().count() == stored


def test_day_and_month_stores_keep_the_same_rows(spark):
    root = f"{data_root()}/odd"
    work = tempfile.mkdtemp(prefix="grain-")
    history = tables.read_message_table(spark, root)
    files = tables.read_message_files(spark, root)
    kept = []
    for grain in ("day", "month"):
        store = MessageStore(spark, f"{work}/{grain}", granularity=grain)
        ingest.backfill_message_files(store, files, history=history)
        ingest.backfill_message_files(store, files)
        kept.append(store.read())
    assert kept[0].count() == kept[1].count()
    assert kept[0].exceptAll(kept[1]).count() == 0
    with pytest.raises(ValueError):
        MessageStore(spark, f"{work}/x", granularity="week")


def test_silent_streaks_on_a_worked_series(spark, series):
    from elrwatch.operators import series as ser

    # SERIES has zeros on days 4 and 16; an extra facility is silent on its last two days.
    rows = [("G", dt.date(2024, 1, 1) + dt.timedelta(days=i), c) for i, c in enumerate([3, 0, 0, 2, 0, 0])]
    extra = spark.createDataFrame(rows, "clean_facility_name string, date date, count bigint")
    got = ser.silent_streaks(series.unionByName(extra), ["clean_facility_name"], dt.date(2024, 1, 6)).collect()
    want = {
        ("F", dt.date(2024, 1, 4), dt.date(2024, 1, 4), 1, False),
        ("F", dt.date(2024, 1, 16), dt.date(2024, 1, 16), 1, False),
        ("G", dt.date(2024, 1, 2), dt.date(2024, 1, 3), 2, False),
        ("G", dt.date(2024, 1, 5), dt.date(2024, 1, 6), 2, True),
    }
    assert {tuple(r) for r in got} == want


def test_zero_fill_keeps_in_range_totals_and_gives_every_day(spark):
    root = f"{data_root()}/odd"
    counts = catalog.facility_daily_counts(spark, root)
    filled = reports.zero_filled_daily_counts(counts)
    in_range = counts.where(F.col("date").between(dt.date(2023, 10, 1), dt.date(2024, 6, 30)))
    assert filled.agg(F.sum("count")).first()[0] == in_range.agg(F.sum("count")).first()[0]
    per_key = filled.groupBy("clean_facility_name").agg(
        F.count(F.lit(1)).alias("days"), F.countDistinct("date").alias("distinct_days")
    )
    assert {(r["days"], r["distinct_days"]) for r in per_key.collect()} == {(274, 274)}
    assert per_key.count() == counts.select("clean_facility_name").distinct().count()


def test_stream_condition_counts_restart_with_late_rows(spark):
    from elrwatch.functions.dates import hl7_date
    from elrwatch.functions.rules import COVID_RULE, any_observation_matches

    root = f"{data_root()}/odd"
    work = tempfile.mkdtemp(prefix="condition-")
    rows = tables.read_message_table(spark, root)
    parts = rows.withColumn("_k", F.pmod(F.xxhash64(*MESSAGE_COLUMNS), F.lit(3)))
    for i in (0, 1, 2):
        parts.where(F.col("_k") == i).drop("_k").write.parquet(f"{work}/staging{i}")
    drop = f"{work}/drop"
    os.makedirs(drop)

    def arrive(i):
        for name in os.listdir(f"{work}/staging{i}"):
            if name.endswith(".parquet"):
                os.link(f"{work}/staging{i}/{name}", f"{drop}/{i}-{name}")

    def run():
        stream = streams.read_message_stream(spark, drop)
        return streams.stream_condition_counts(stream, f"{work}/counts", f"{work}/cp")

    arrive(1)
    run()
    arrive(0)
    run()
    arrive(2)
    streamed = run()
    batch = (
        rows.where(any_observation_matches(F.col("observations"), [COVID_RULE]))
        .select(hl7_date(F.col("MSH_1_6")).alias("date"))
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .count()
    )
    assert _sorted(streamed) == _sorted(batch)
    assert _sorted(run()) == _sorted(streamed)


def test_fused_series_equals_grid_then_fold(spark):
    from elrwatch.operators import series as ser

    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 20)
    rows = [("A", start + dt.timedelta(days=i), (i * 7) % 5) for i in range(0, 20, 2)]
    rows += [("B", dt.date(2023, 12, 31), 4), ("B", None, 3)]  # no in-range day at all
    rows += [("C", end, 9), ("C", end + dt.timedelta(days=1), 2)]
    counts = spark.createDataFrame(rows, "clean_facility_name string, date date, count bigint")
    fused = anomaly.zero_filled_ewma(counts, ["clean_facility_name"], start, end, n=3)
    grid = anomaly.ewma(ser.zero_fill(counts, ["clean_facility_name"], start, end), ["clean_facility_name"], n=3, method="fold")
    assert _sorted(fused) == _sorted(grid.select(*fused.columns))
    assert fused.count() == 3 * 20
