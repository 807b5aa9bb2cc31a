"""Resumable backfill of the daily tables over a range of days.

Each table is backfilled with one Spark job covering all of its unfinished days
(dynamic partition overwrite swaps in each day's directory at commit), instead of
one small job per day. A ledger records every completed (table, day) after its
job commits; a restarted run redoes only days missing from the ledger, and since
every write replaces whole days, redoing a day is harmless.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingsmith.operators import extracts as X
from pingsmith.plans.daily import (
    CONTAINER_FILES,
    CONTAINER_TABLE,
    ENROLMENT_FILES,
    ENROLMENT_TABLE,
    EVENT_FILES,
    EVENT_TABLE,
)
from pingsmith.sources.sinks import clear_day, table_path, write_days
from pingsmith.sources.study import StudyData
from pingsmith.sources.tables import read_parquet_if_exists

LEDGER = "_backfill_ledger"
LEDGER_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("day", T.StringType())])


def day_range(first_day: str, last_day: str) -> list[str]:
    start = datetime.strptime(first_day, "%Y%m%d").date()
    end = datetime.strptime(last_day, "%Y%m%d").date()
    if end < start:
        raise ValueError("last day precedes first day")
    return [(start + timedelta(days=i)).strftime("%Y%m%d") for i in range((end - start).days + 1)]


def daily_tables(data: StudyData):
    """(table name, partition key, files per day, builder over all-day pings with a day column)."""
    return [
        (
            ENROLMENT_TABLE,
            "submission",
            ENROLMENT_FILES,
            lambda days: X.enrolments(
                data.pings(X.ENROLMENT_DOC_TYPE, days, data.application), data.addon_id, day_column="submission"
            ),
        ),
        (
            EVENT_TABLE,
            "submission",
            EVENT_FILES,
            lambda days: X.experiment_events(
                data.pings(X.EVENT_DOC_TYPE, days, data.application), data.key, data.addon_id, day_column="submission"
            ),
        ),
        (
            CONTAINER_TABLE,
            "submission_date",
            CONTAINER_FILES,
            lambda days: X.container_events(
                data.pings(X.EVENT_DOC_TYPE, days, data.application), day_column="submission_date"
            ),
        ),
    ]


def completed_units(data: StudyData, out_root: str) -> set[tuple[str, str]]:
    """(table, day) pairs already recorded as done; at most tables x days rows."""
    ledger = read_parquet_if_exists(data.spark, f"{out_root.rstrip('/')}/{LEDGER}", LEDGER_SCHEMA)
    if ledger is None:
        return set()
    return {(r["table_name"], r["day"]) for r in ledger.distinct().collect()}


def _record(data: StudyData, out_root: str, table: str, days: list[str]) -> None:
    rows = [(table, d) for d in days]
    data.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{out_root.rstrip('/')}/{LEDGER}"
    )


def _days_in(rows: DataFrame | None, key: str, days: list[str]) -> set[str]:
    """Those of ``days`` that ``rows`` has; none if there is no table yet."""
    if rows is None or not days:
        return set()
    return {str(r[key]) for r in rows.where(F.col(key).isin(*days)).select(key).distinct().collect()}


def backfill(data: StudyData, out_root: str, first_day: str, last_day: str, stop_after: int | None = None) -> DataFrame:
    """Backfill the three daily tables for every day from ``first_day`` to ``last_day``.

    Returns one row per (table_name, day) with the rows stored in that partition.
    ``stop_after`` ends the run after that many tables, leaving the rest for a
    restart (used to exercise resumption).
    """
    days = day_range(first_day, last_day)
    done = completed_units(data, out_root)
    spark = data.spark
    finished = 0
    for name, key, files, build in daily_tables(data):
        if stop_after is not None and finished >= stop_after:
            break
        pending = [d for d in days if (name, d) not in done]
        if pending:
            path = table_path(out_root, name)
            rows = build(pending)
            before = _days_in(read_parquet_if_exists(spark, path), key, pending)
            write_days(rows, path, key, files)
            # A day stored earlier may have no rows now: only the new rows tell.
            filled = _days_in(read_parquet_if_exists(spark, path), key, pending) - before
            filled |= _days_in(rows, key, sorted(before))
            for d in sorted(set(pending) - filled):
                clear_day(rows.drop(key), f"{path}/{key}={d}")
            _record(data, out_root, name, pending)
        finished += 1
    return stored_counts(data, out_root, days)


def stored_counts(data: StudyData, out_root: str, days: list[str]) -> DataFrame:
    """Rows stored per (table, day) over the range, 0 for empty or missing days."""
    spark = data.spark
    grid = spark.createDataFrame(
        [(name, d) for name, _, _, _ in daily_tables(data) for d in days], LEDGER_SCHEMA
    )
    parts = []
    for name, key, _, _ in daily_tables(data):
        path = table_path(out_root, name)
        stored = read_parquet_if_exists(spark, path)
        if stored is None:
            continue
        stored = stored.select(F.col(key).cast("string").alias("day"))
        parts.append(stored.groupBy("day").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "day", "rows"))
    counts = spark.createDataFrame([], "table_name string, day string, rows bigint")
    for p in parts:
        counts = counts.unionByName(p)
    return grid.join(counts, ["table_name", "day"], "left").select(
        "table_name", "day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
