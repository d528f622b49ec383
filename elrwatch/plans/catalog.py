"""Every job of the library bound to a table folder: ``job(spark, root) -> DataFrame``.

``root`` holds the stored tables as ``<table>.parquet`` (lab_messages, legacy_messages,
message_files, file_manifest, facility_list, condition_rules). Jobs that write (loads,
rewrites, streams, report folders) put their output in a new folder under the session's
checkpoint folder (see ``elrwatch.session``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elrwatch.operators import anomaly, columns, conditions, facilities, forecast, legacy, patients, shred
from elrwatch.operators import messages as msg
from elrwatch.plans import ingest, investigations, reports
from elrwatch.session import cut_lineage, new_work_dir
from elrwatch.sources import files as fsrc
from elrwatch.sources import tables
from elrwatch.sources.sinks import read_report_csv, write_report_csv, written_rows
from elrwatch.sources.store import MessageStore
from elrwatch.streaming import jobs as streams

# Clock of the file-window query: the look-back window ends at this time (UTC).
RECENT_AS_OF = dt.datetime(2024, 6, 20, tzinfo=dt.timezone.utc)

# Last training day of the volume forecast; the rest of the season is held out.
FORECAST_TRAIN_END = "2024-05-31"


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_message_table(spark, root)


def _lookup(spark: SparkSession, root: str) -> DataFrame:
    return tables.clean_facility_list(tables.read_facility_table(spark, root))


def _files(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_message_files(spark, root)


def _split(spark: SparkSession, root: str, boundary: str = "segment") -> DataFrame:
    return shred.split_batches(ingest.spread_files(_files(spark, root)), boundary)


def _rules(spark: SparkSession, root: str):
    return conditions.load_rules(tables.read_condition_rules(spark, root))


# Stored messages --------------------------------------------------------------------------


def dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the message table with each repeated row kept once."""
    store = MessageStore(spark, new_work_dir(spark, "dedupe_messages") + "/messages")
    return store.rewrite_from(_messages(spark, root))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return msg.duplicate_groups(_messages(spark, root))


def control_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return msg.control_id_conflicts(_messages(spark, root))


def message_dates(spark: SparkSession, root: str) -> DataFrame:
    return msg.message_dates(_messages(spark, root))


def message_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return msg.message_timestamps(_messages(spark, root))


def reporting_lag(spark: SparkSession, root: str) -> DataFrame:
    return msg.reporting_lag(_messages(spark, root), resolution="day")


def reporting_lag_seconds(spark: SparkSession, root: str) -> DataFrame:
    return msg.reporting_lag(_messages(spark, root), resolution="second")


def extract_observations(spark: SparkSession, root: str) -> DataFrame:
    return msg.extract_observations(_messages(spark, root))


def observation_signature_counts(spark: SparkSession, root: str) -> DataFrame:
    return msg.observation_signature_counts(_messages(spark, root))


def result_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return msg.result_value_profile(_messages(spark, root))


def match_observations(spark: SparkSession, root: str) -> DataFrame:
    return msg.match_observations(_messages(spark, root))


def classify_messages(spark: SparkSession, root: str) -> DataFrame:
    return conditions.classify_messages(_messages(spark, root))


def classify_by_rules(spark: SparkSession, root: str) -> DataFrame:
    return conditions.classify_by_rules(_messages(spark, root), _rules(spark, root))


def split_facility_components(spark: SparkSession, root: str) -> DataFrame:
    split = facilities.split_facility_components(_messages(spark, root))
    return split.select("MSH_1_9", "facility_name", "CLIA", "identifier")


def widen_observations(spark: SparkSession, root: str) -> DataFrame:
    return legacy.widen_observations(_messages(spark, root))


# Facility lookup --------------------------------------------------------------------------


def read_facility_list(spark: SparkSession, root: str) -> DataFrame:
    return _lookup(spark, root)


def join_known_facilities(spark: SparkSession, root: str) -> DataFrame:
    known = reports.known_messages(_messages(spark, root), _lookup(spark, root), drop_unnamed=False)
    return known.select("MSH_1_9", "MSH_1_6", "facility_name", "CLIA", "clean_facility_name")


def join_all_facilities(spark: SparkSession, root: str) -> DataFrame:
    keyed = facilities.with_facility_keys(_messages(spark, root).select("MSH_1_9", "MSH_1_6", "MSH_1_3"))
    joined = facilities.join_all_facilities(keyed, _lookup(spark, root))
    return joined.select("MSH_1_9", "MSH_1_6", "facility_name", "CLIA", "clean_facility_name")


def unknown_senders(spark: SparkSession, root: str) -> DataFrame:
    return facilities.unknown_senders(_messages(spark, root).select("MSH_1_3"), _lookup(spark, root))


def facility_alias_map(spark: SparkSession, root: str) -> DataFrame:
    return facilities.facility_alias_map(_messages(spark, root), _lookup(spark, root))


# Facility volume --------------------------------------------------------------------------


def _facility_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.facility_daily_counts(_messages(spark, root), _lookup(spark, root))


def facility_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return _facility_counts(spark, root)


def active_facilities(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_facilities(_facility_counts(spark, root))


def zero_filled_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.zero_filled_daily_counts(_facility_counts(spark, root))


def facility_silent_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each run of consecutive silent days per known facility in the season, ordered by
    facility then first day."""
    streaks = reports.facility_silent_streaks(_facility_counts(spark, root))
    return streaks.orderBy("clean_facility_name", "first_day")


def facility_ewma(spark: SparkSession, root: str) -> DataFrame:
    return reports.modelled_series(_facility_counts(spark, root), reports.DEFAULT_START, reports.DEFAULT_END)


def facility_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.facility_day_over_day(reports.zero_filled_daily_counts(_facility_counts(spark, root)))


def _written_report(
    spark: SparkSession, name: str, report: DataFrame, order: list[str], null_value: str
) -> DataFrame:
    """Write ``report`` in ``order`` as the dashboard's CSV folder (header, NULL written as
    ``null_value``) and return the written rows read back with the report's schema, in the
    same order."""
    path = write_report_csv(report.orderBy(*order), f"{new_work_dir(spark, name)}/{name}", null_value)
    return read_report_csv(spark, path, report.schema, null_value).orderBy(*order)


def _facility_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.facility_volume_report(_messages(spark, root), _lookup(spark, root))


def facility_volume_report(spark: SparkSession, root: str) -> DataFrame:
    """The report written for the dashboard as CSV (missing values empty), ordered by facility
    then date, and returned as written."""
    return _written_report(
        spark, "facility_volume_report", _facility_report(spark, root), ["clean_facility_name", "date"], ""
    )


def facility_volume_report_by_week(spark: SparkSession, root: str) -> DataFrame:
    """The facility report on Monday-to-Sunday weekly counts, ordered by facility then week."""
    weekly = reports.facility_volume_report_by_week(_messages(spark, root), _lookup(spark, root))
    return weekly.orderBy("clean_facility_name", "week_start")


def volume_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """Weekday-and-trend regression forecast of each facility's zero-filled daily counts,
    trained through May and checked on the held-out June days."""
    filled = reports.zero_filled_daily_counts(_facility_counts(spark, root))
    return forecast.weekday_trend_forecast(filled, reports.FACILITY, FORECAST_TRAIN_END)


def facility_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    return anomaly.error_metrics(_facility_report(spark, root))


def facility_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.facility_alert_summary(_facility_report(spark, root))


def latest_day_alerts(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_day_alerts(_facility_report(spark, root))


def facility_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th percentile and largest test-to-message lag per known facility and week."""
    return reports.facility_lag_percentiles(_messages(spark, root), _lookup(spark, root))


def outage_delayed_reports(spark: SparkSession, root: str) -> DataFrame:
    """Each known facility's silences, with the lab reports they held back."""
    return investigations.outage_delayed_reports(_messages(spark, root), _lookup(spark, root), _rules(spark, root))


def reporting_lag_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each known facility's reporting lag, message by message, with its moving average."""
    return investigations.reporting_lag_trend(_messages(spark, root), _lookup(spark, root))


def positivity_drift(spark: SparkSession, root: str) -> DataFrame:
    """Whether a laboratory finds more positives than all others with the same test."""
    return investigations.positivity_drift(_messages(spark, root), _lookup(spark, root), _rules(spark, root))


def report_revisions(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load the file drop into the message table in ``work``, write the refreshed facility report as CSV, and list what
    changed since the last one. The first run compares with the report over the stored messages alone."""
    work = work or new_work_dir(spark, "report_revisions")
    store = MessageStore(spark, f"{work}/messages")
    store.build_from(_messages(spark, root))
    old = cut_lineage(reports.facility_volume_report(store.read(), _lookup(spark, root), distinct_input=True))
    loaded = ingest.backfill_message_files(store, _files(spark, root))
    new = reports.facility_volume_report(loaded, _lookup(spark, root), distinct_input=True)
    path = write_report_csv(new.orderBy("clean_facility_name", "date"), f"{work}/facility_volume_report", "")
    return investigations.report_revisions(old, read_report_csv(spark, path, new.schema, ""))


def spike_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The tests behind each spike of the facility volume report."""
    return investigations.spike_drivers(_messages(spark, root), _lookup(spark, root), _facility_report(spark, root))


# Data quality -----------------------------------------------------------------------------


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality report written for the dashboard as CSV (missing values NA), returned as
    written."""
    report = reports.data_quality_report(_messages(spark, root), _lookup(spark, root))
    return _written_report(
        spark, "data_quality_report", report, ["clean_facility_name", "date", "segment"], "NA"
    )


def data_quality_report_literal(spark: SparkSession, root: str) -> DataFrame:
    return reports.data_quality_report(
        _messages(spark, root), _lookup(spark, root), blank="null", threshold=0.2
    )


def blank_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.blank_rates(_messages(spark, root), _lookup(spark, root))


def blank_rates_null_only(spark: SparkSession, root: str) -> DataFrame:
    return reports.blank_rates(_messages(spark, root), _lookup(spark, root), blank="null")


def mean_reporting_lag(spark: SparkSession, root: str) -> DataFrame:
    return reports.mean_reporting_lag(_messages(spark, root), _lookup(spark, root))


# Condition volume -------------------------------------------------------------------------


def condition_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.condition_daily_counts(_messages(spark, root))


def condition_weekly_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.condition_weekly_counts(reports.condition_daily_counts(_messages(spark, root)))


def facility_positive_counts(spark: SparkSession, root: str) -> DataFrame:
    """Positive COVID messages per known facility and day, with all messages and the share."""
    return reports.facility_positive_counts(_messages(spark, root), _lookup(spark, root))


def condition_volume_report(spark: SparkSession, root: str) -> DataFrame:
    """The condition report written for the dashboard as CSV (missing values NA), returned as
    written."""
    report = reports.condition_volume_report(_messages(spark, root))
    return _written_report(spark, "condition_volume_report", report, ["condition", "date"], "NA")


def condition_volume_silent_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.condition_volume_report(_messages(spark, root), fill="silent_days")


def condition_volume_by_rules(spark: SparkSession, root: str) -> DataFrame:
    return reports.condition_volume_report(_messages(spark, root), rules=_rules(spark, root))


def condition_cases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Disease cases per condition and person over stored and archived messages. Positives without a valid
    day or a full name and birth date are written to ``<out>/unassigned_positives`` for matching by hand."""
    positives = patients.positive_messages(union_message_sources(spark, root), _rules(spark, root))
    out = out or new_work_dir(spark, "condition_cases")
    positives.where(~patients.is_assignable()).write.mode("overwrite").parquet(f"{out}/unassigned_positives")
    return patients.condition_cases(positives)


def fill_patient_details(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stored messages with blank patient details filled from the same person's other messages, written
    as a table of their own in the folder ``out``."""
    out = out or new_work_dir(spark, "fill_patient_details")
    filled = patients.fill_patient_details(_messages(spark, root), union_message_sources(spark, root))
    filled.write.mode("overwrite").parquet(f"{out}/completed_messages")
    return spark.read.parquet(f"{out}/completed_messages")


# File drop --------------------------------------------------------------------------------


def scan_message_files(spark: SparkSession, root: str) -> DataFrame:
    return fsrc.scan_message_files(_files(spark, root))


def recent_files(spark: SparkSession, root: str) -> DataFrame:
    return fsrc.recent_files(_files(spark, root).select("path", "modified_at"), RECENT_AS_OF, 24)


def ingest_errors(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine list of the drop, written as the quarantine table beside a message
    table and returned as stored."""
    store = _store(spark, "ingest_errors")
    store.append_errors(fsrc.ingest_errors(_files(spark, root), tables.read_file_manifest(spark, root)))
    return store.read_errors()


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return fsrc.manifest_reconciliation(
        _files(spark, root).select("path", "length"), tables.read_file_manifest(spark, root)
    )


def split_batches(spark: SparkSession, root: str) -> DataFrame:
    return _split(spark, root)


def split_batches_anywhere(spark: SparkSession, root: str) -> DataFrame:
    return _split(spark, root, boundary="anywhere")


def explode_segments(spark: SparkSession, root: str) -> DataFrame:
    return shred.explode_segments(_split(spark, root))


def explode_fields(spark: SparkSession, root: str) -> DataFrame:
    return shred.explode_fields(shred.explode_segments(_split(spark, root)))


def select_fixed_fields(spark: SparkSession, root: str) -> DataFrame:
    return shred.select_fixed_fields(_split(spark, root))


def pivot_fields(spark: SparkSession, root: str) -> DataFrame:
    return shred.pivot_fields(_split(spark, root))


def sanitize_columns(spark: SparkSession, root: str) -> DataFrame:
    """The file drop pivoted to one column per field address written ``LABEL-occurrence.position``,
    then every column name made storable: characters outside [a-zA-Z0-9_] become '_'."""
    wide = shred.pivot_fields(_split(spark, root), separator=("-", "."))
    return columns.sanitize_columns(wide)


def file_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per file and the sender of each file's first message."""
    return shred.file_message_counts(ingest.spread_files(_files(spark, root)))


def current_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The current value of every lab result in the drop, written as a table in the folder ``out``. Results
    without an accession number are set aside in a table beside it."""
    out = out or new_work_dir(spark, "current_results")
    kept = ingest.spread_files(fsrc.exclude_paths(_files(spark, root)))
    messages = shred.shred_files(kept, keep=["modified_at", "path"])
    seen = F.struct("modified_at", "path", "message_no").alias("seen")
    results = messages.select("MSH_1_3", "OBR_1_3", seen, F.inline("observations"))
    results.where("OBR_1_3 = ''").write.mode("overwrite").parquet(f"{out}/results_without_accession")
    msg.current_results(results.where("OBR_1_3 <> ''")).write.mode("overwrite").parquet(f"{out}/current_results")
    return spark.read.parquet(f"{out}/current_results")


# Loads ------------------------------------------------------------------------------------


def _store(spark: SparkSession, job: str, target: str | None = None) -> MessageStore:
    """The message table at ``target``, or a new one in a folder of this run."""
    return MessageStore(spark, target or new_work_dir(spark, job) + "/messages")


def ingest_message_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The daily load: the last 24 hours of files before the newest one, appended to the message
    table at ``target``. The first run builds that table from the stored messages."""
    store = _store(spark, "ingest_message_files", target)
    return ingest.ingest_message_files(store, _files(spark, root), history=_messages(spark, root))


def backfill_message_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    store = _store(spark, "backfill_message_files", target)
    return ingest.backfill_message_files(store, _files(spark, root), history=_messages(spark, root))


def daily_load_history(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """What each day's load added to the table ``source_data`` of ``database``, which starts with the stored
    messages. By default each run makes a database of its own; with that of an earlier run nothing is added."""
    work = new_work_dir(spark, "daily_load_history")
    if database is None:
        database = "loads_" + work.rsplit("-", 1)[1]
        spark.sql(f"CREATE DATABASE {database} LOCATION '{work}'")
    location = spark.catalog.getDatabase(database).locationUri
    store = MessageStore(spark, f"{location}/source_data", name=f"{database}.source_data")
    return ingest.load_by_day(store, _files(spark, root), _messages(spark, root), f"{work}/shredded")


def migrate_legacy_messages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    store = _store(spark, "migrate_legacy_messages", target)
    return ingest.migrate_legacy_messages(
        store, tables.read_legacy_messages(spark, root), history=_messages(spark, root)
    )


def legacy_already_migrated(spark: SparkSession, root: str) -> DataFrame:
    return ingest.legacy_already_migrated(tables.read_legacy_messages(spark, root), _messages(spark, root))


def pair_observations(spark: SparkSession, root: str) -> DataFrame:
    return legacy.pair_observations(tables.read_legacy_messages(spark, root))


def union_message_sources(spark: SparkSession, root: str) -> DataFrame:
    converted = legacy.convert_legacy(tables.read_legacy_messages(spark, root))
    return legacy.union_message_sources(_messages(spark, root), converted)


# Streams ----------------------------------------------------------------------------------


def _stream_path(root: str, table: str) -> str:
    """Stream source path of a stored table. A stream accepts a single file only through a
    pattern, so the last letter is written as one; it matches this table's name alone."""
    path = tables.table_path(root, table)
    return f"{path[:-1]}[{path[-1]}]"


def stream_message_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load newly arrived files into the message table in ``work``, which the first run builds from
    the stored messages. Like the other streams, a run with the ``work`` folder of an earlier one
    goes on where that stopped; by default each run starts anew."""
    work = work or new_work_dir(spark, "stream_message_ingest")
    store = MessageStore(spark, work + "/messages")
    store.build_from(_messages(spark, root))
    stream = streams.read_file_stream(spark, _stream_path(root, "message_files"))
    return streams.stream_message_ingest(stream, store, work + "/checkpoint")


def stream_ingest_errors(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Quarantine stream: every streamed file that is not valid UTF-8, manual uploads
    included. The files are not rejected: ``stream_message_ingest`` loads them (with
    replacement characters) and keeps the same quarantine rows beside the table."""
    work = work or new_work_dir(spark, "stream_ingest_errors")
    stream = streams.read_file_stream(spark, _stream_path(root, "message_files"))
    return streams.stream_ingest_errors(stream, work + "/errors", work + "/checkpoint")


def stream_daily_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream_daily_counts")
    stream = streams.read_message_stream(spark, _stream_path(root, "lab_messages"))
    store = MessageStore(spark, work + "/counted_messages", digests_only=True)
    return streams.stream_daily_counts(
        stream, _lookup(spark, root), store, work + "/counts", work + "/checkpoint"
    )


def stream_condition_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "stream_condition_counts")
    stream = streams.read_message_stream(spark, _stream_path(root, "lab_messages"))
    return streams.stream_condition_counts(stream, work + "/counts", work + "/checkpoint")


# Scheduled runs ---------------------------------------------------------------------------


def write_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Overwrite the three report folders as CSV with a header; returns (report, path, rows)."""
    out = out or new_work_dir(spark, "write_reports")
    messages, lookup = _messages(spark, root), _lookup(spark, root)
    return _write_all(spark, out, messages, lookup)


def _write_all(
    spark: SparkSession, out: str, messages: DataFrame, lookup: DataFrame, distinct_input: bool = False
) -> DataFrame:
    """Write the three reports; return (report, path, rows) counted from the written files."""
    facility = reports.facility_volume_report(messages, lookup, distinct_input=distinct_input)
    plan = [
        ("facility_volume", facility.orderBy("clean_facility_name", "date"), ""),
        (
            "data_quality",
            reports.data_quality_report(messages, lookup).orderBy("clean_facility_name", "date", "segment"),
            "NA",
        ),
        ("condition_volume", reports.condition_volume_report(messages).orderBy("date"), "NA"),
    ]
    summary = None
    for name, report, null_value in plan:
        path = write_report_csv(report, f"{out}/{name}", null_value=null_value)
        rows = written_rows(spark, name, path)
        summary = rows if summary is None else summary.unionByName(rows)
    return summary


def daily_monitoring_run(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load the day's files into the message table in ``work``, then rebuild the facility, quality
    and condition reports from it. Give the same ``work`` folder every day; by default each run
    builds a new table."""
    work = work or new_work_dir(spark, "daily_monitoring_run")
    store = MessageStore(spark, work + "/messages")
    stored = ingest.ingest_message_files(store, _files(spark, root), history=_messages(spark, root))
    return _write_all(spark, work + "/reports", stored, _lookup(spark, root), distinct_input=True)
