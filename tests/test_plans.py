"""Plan shapes that the jobs rely on to scale: shredding stays within each row, lookups are
broadcast only after their size is checked, aggregations combine before they shuffle, scans
read only the columns a job needs, and the default reports stay in the JVM."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from conftest import data_root
from elrwatch.operators import facilities, shred
from elrwatch.plans import reports
from elrwatch.sources import tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", plan)


def _inputs(spark, folder="sf0.001"):
    root = f"{data_root()}/{folder}"
    messages = tables.read_message_table(spark, root)
    lookup = tables.clean_facility_list(tables.read_facility_table(spark, root))
    return root, messages, lookup


def test_shredding_a_drop_does_not_shuffle(spark):
    root, _, _ = _inputs(spark)
    files = tables.read_message_files(spark, root)
    plan = plan_of(shred.select_fixed_fields(shred.split_batches(files)))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_lookup_is_broadcast_only_when_small(spark):
    _, messages, lookup = _inputs(spark)
    keyed = facilities.with_facility_keys(messages.select("MSH_1_3"))
    small = plan_of(facilities.join_known_facilities(keyed, lookup))
    assert "BroadcastHashJoin" in small
    # With Spark's own size-based broadcast turned off, a lookup over the row limit is joined
    # by shuffling, not broadcast by this library.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capped = plan_of(facilities.join_known_facilities(keyed, lookup, max_rows=1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastExchange" not in capped


def test_daily_counts_combine_before_the_shuffle(spark):
    _, messages, lookup = _inputs(spark)
    plan = plan_of(reports.facility_daily_counts(messages, lookup))
    assert "partial_count" in plan
    # Keeping each message once shuffles on a digest of the whole message, so a facility holding a
    # large share of the rows is spread over many tasks, and no message text is moved.
    shuffles = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert any("_digest" in line for line in shuffles)
    assert not any("observations" in line or "NTE_1_3" in line for line in shuffles)


def test_reports_of_a_date_range_skip_other_years_in_the_scan(spark):
    _, messages, lookup = _inputs(spark)
    for report in (reports.condition_volume_report(messages), reports.facility_volume_report(messages, lookup)):
        pushed = [line for line in plan_of(report).splitlines() if "PushedFilters" in line]
        assert any("GreaterThanOrEqual(MSH_1_6,20231001)" in x and "LessThan(MSH_1_6,20240701)" in x for x in pushed)


def test_known_senders_are_matched_without_sorting_messages(spark):
    _, messages, lookup = _inputs(spark)
    assert "SortAggregate" not in plan_of(facilities.known_distinct_messages(messages, lookup))


def test_counts_on_a_kept_store_read_only_the_key_columns(spark):
    _, messages, lookup = _inputs(spark)
    plan = plan_of(reports.facility_daily_counts(messages, lookup, distinct_input=True))
    message_scans = [s for s in read_schemas(plan) if "MSH_1_3" in s]
    assert message_scans and all("observations" not in s and "PID_1_5" not in s for s in message_scans)


def test_condition_report_reads_time_and_observations_only(spark):
    _, messages, _ = _inputs(spark)
    plan = plan_of(reports.condition_volume_report(messages))
    scans = read_schemas(plan)
    assert scans and all("MSH_1_3" not in s and "PID_1_5" not in s for s in scans)


def test_default_reports_run_without_python_workers(spark):
    _, messages, lookup = _inputs(spark)
    for df in (
        reports.facility_volume_report(messages, lookup),
        reports.facility_volume_report_by_week(messages, lookup),
        reports.condition_volume_report(messages),
        reports.data_quality_report(messages, lookup),
    ):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_model_windows_are_partitioned_by_series(spark):
    _, messages, lookup = _inputs(spark)
    plan = plan_of(reports.facility_volume_report(messages, lookup))
    assert "SinglePartition" not in plan
    report_filter = plan_of(reports.facility_volume_report(messages, lookup).where(F.col("alert") == 2))
    assert "SinglePartition" not in report_filter


def test_hot_sender_counts_match_plain_python(spark):
    """One sender holds a third of the rows; some rows repeat; some senders lack a CLIA. The
    counts must equal a plain count of distinct (message, clean name) pairs per day."""
    import datetime as dt

    from elrwatch.schema import MESSAGE_SCHEMA

    # Made-up senders and messages for the test.
    senders = ["HOT LAB^11D0000001^CLIA", "Clinic A^22D0000002^CLIA", "Clinic B", "Stray^99D9^CLIA"]
    lookup_rows = [
        ("HOT LAB", "11D0000001", "Hot Lab"),
        ("Clinic A", "22D0000002", "Clinic A"),
        ("Clinic A", "22D0000002", "Clinic A"),
        ("Clinic B", None, "Clinic B"),
    ]
    rows = []
    for i in range(300):
        sender = senders[0] if i % 3 == 0 else senders[1 + i % 3]
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 7)
        base = [f"{day:%Y%m%d}0930", f"C{i % 40}", sender] + [""] * 13
        observation = [(1, "SARS-CoV-2 RNA", "Detected", None)]
        rows.append(tuple(base) + (observation,))
        if i % 5 == 0:
            rows.append(tuple(base) + (observation,))
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    lookup = spark.createDataFrame(lookup_rows, "facility_name string, CLIA string, clean_facility_name string")

    got = {(r[0], r[1]): r[2] for r in reports.facility_daily_counts(messages, lookup).collect()}

    names = {(fn, clia): clean for fn, clia, clean in lookup_rows}
    pairs = set()
    for row in rows:
        parts = row[2].split("^")
        key = (parts[0], parts[1] if len(parts) > 1 else None)
        if key in names:
            pairs.add((row[:16] + (tuple(row[16]),), names[key]))
    want: dict = {}
    for row, clean in pairs:
        day = dt.datetime.strptime(row[0][:8], "%Y%m%d").date()
        want[(clean, day)] = want.get((clean, day), 0) + 1
    assert got == want


def test_lag_percentiles_combine_before_the_shuffle(spark):
    _, messages, lookup = _inputs(spark)
    plan = plan_of(reports.facility_lag_percentiles(messages, lookup, distinct_input=True))
    assert "partial_percentile_approx" in plan
    assert not any(node in plan for node in PYTHON_NODES)
