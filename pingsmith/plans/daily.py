"""Daily extract jobs: enrolments, experiment events, container events and the search log.

Each job scans only the document type, day and application it needs, builds its
table with one declarative plan, and (unless ``save`` is false) replaces that day's
partition. With ``save=False`` the jobs write nothing and only return the rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingsmith.operators import extracts as X
from pingsmith.sources.sinks import day_path, table_path, write_day, write_snapshot
from pingsmith.sources.study import StudyData

ENROLMENT_TABLE = "testpilot"
EVENT_TABLE = "testpilottest"
SEARCH_TABLE = "search"
CONTAINER_TABLE = "containers"

# Output files per written day (or per table for the search snapshot).
ENROLMENT_FILES = 1
EVENT_FILES = 80
CONTAINER_FILES = 80
SEARCH_FILES = 1


def yesterday_utc(today: date | None = None) -> str:
    """The calendar day before the run date in UTC, as yyyyMMdd."""
    today = today or datetime.now(timezone.utc).date()
    return (today - timedelta(days=1)).strftime("%Y%m%d")


def resolve_day(day: str | None) -> str:
    if day is None:
        return yesterday_utc()
    datetime.strptime(day, "%Y%m%d")
    return day


def enrolments_for_day(data: StudyData, day: str) -> DataFrame:
    pings = data.pings(X.ENROLMENT_DOC_TYPE, day, data.application)
    return X.enrolments(pings, data.addon_id)


def experiment_events_for_day(data: StudyData, day: str) -> DataFrame:
    key = data.key  # checked before the pings are touched
    pings = data.pings(X.EVENT_DOC_TYPE, day, data.application)
    return X.experiment_events(pings, key, data.addon_id)


def container_events_for_day(data: StudyData, day: str) -> DataFrame:
    pings = data.pings(X.EVENT_DOC_TYPE, day, data.application)
    return X.container_events(pings)


def run_enrolments(data: StudyData, out_root: str | None, day: str | None = None, save: bool = True) -> DataFrame:
    day = resolve_day(day)
    df = enrolments_for_day(data, day)
    if save:
        write_day(df, out_root, ENROLMENT_TABLE, day, "submission", ENROLMENT_FILES)
    return df


def run_experiment_events(
    data: StudyData, out_root: str | None, day: str | None = None, save: bool = True
) -> DataFrame:
    """Experiment events for a day; the key is checked before any ping is read."""
    day = resolve_day(day)
    df = experiment_events_for_day(data, day)
    if save:
        write_day(df, out_root, EVENT_TABLE, day, "submission", EVENT_FILES)
    return df


def run_containers(data: StudyData, out_root: str | None, day: str | None = None, save: bool = True) -> DataFrame:
    day = resolve_day(day)
    df = container_events_for_day(data, day)
    if save:
        write_day(df, out_root, CONTAINER_TABLE, day, "submission_date", CONTAINER_FILES)
    return df


def run_search_log(data: StudyData, out_root: str | None, save: bool = True) -> DataFrame:
    df = data.search_typed
    if save:
        write_snapshot(df, table_path(out_root, SEARCH_TABLE), SEARCH_FILES)
    return df


def run_daily(
    data: StudyData, out_root: str | None, day: str | None = None, save: bool = True
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The daily run: enrolments and experiment events for the day, and the whole search log.

    The key is read and checked once (``data.key``) and shared by the run.
    """
    day = resolve_day(day)
    _ = data.key
    enrol = run_enrolments(data, out_root, day, save)
    events = run_experiment_events(data, out_root, day, save)
    search = run_search_log(data, out_root, save)
    return enrol, events, search


def daily_report(
    data: StudyData, out_root: str | None, day: str | None = None, save: bool = True
) -> DataFrame:
    """Run the daily extract and report the rows of each table.

    When the tables were written, rows are counted from the written files, so the
    extract plans are not evaluated a second time.
    """
    day = resolve_day(day)
    enrol, events, search = run_daily(data, out_root, day, save)
    spark = data.spark
    if save:
        enrol = spark.read.parquet(day_path(out_root, ENROLMENT_TABLE, day))
        events = spark.read.parquet(day_path(out_root, EVENT_TABLE, day))
        search = spark.read.parquet(table_path(out_root, SEARCH_TABLE))
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in ((ENROLMENT_TABLE, enrol), (EVENT_TABLE, events), (SEARCH_TABLE, search))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def latest_submission_day(data: StudyData) -> str | None:
    """The most recent submission day in the ping store (one aggregated value)."""
    row = data.pings().agg(F.max("submissionDate").alias("d")).first()
    return None if row is None else row["d"]
