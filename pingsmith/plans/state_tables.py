"""Jobs that keep stored tables current: quarantine split, latest client state,
attribute history and the profile snapshot.

Merging jobs take the stored table's path and a new path: they read the stored
version, merge one day in and write the result as a new version, so readers of the
stored version never see a half-merged table and a failed run leaves it untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingsmith.operators import history as H
from pingsmith.operators import quality as Q
from pingsmith.plans.profile_merge import previous_day
from pingsmith.sources.sinks import by_partition, day_path, table_path, write_day, write_days, write_snapshot
from pingsmith.sources.study import StudyData

CLEAN_TABLE = "pings_clean"
QUARANTINE_TABLE = "pings_quarantine"
PROFILE_FILES = 1


def run_quarantine(data: StudyData, out_root: str, day: str) -> tuple[str, str]:
    """Split one day's study pings into a clean day partition (rows unchanged) and a
    quarantine day partition (document, type, client and first failing check).

    Rerunning the day replaces both partitions.
    """
    pings = data.pings(Q.STUDY_DOC_TYPES, day)
    clean, rejected = Q.ping_quarantine(pings)
    write_day(clean, out_root, CLEAN_TABLE, day, "submission", files=None)
    write_day(rejected, out_root, QUARANTINE_TABLE, day, "submission", files=None)
    return day_path(out_root, CLEAN_TABLE, day), day_path(out_root, QUARANTINE_TABLE, day)


def quarantine_all_days(data: StudyData, out_root: str) -> DataFrame:
    """Split the study pings of every day at once, into the same day partitions, and return the stored rejected rows."""
    day = F.col("submissionDate").alias("submission")
    clean, rejected = Q.ping_quarantine(data.pings(Q.STUDY_DOC_TYPES), keep=(day,))
    write_days(clean.withColumn("submission", day), table_path(out_root, CLEAN_TABLE), "submission", None)
    path = write_days(rejected, table_path(out_root, QUARANTINE_TABLE), "submission", None)
    return data.spark.read.schema(rejected.schema).parquet(path).drop("submission")


def upsert_latest_day(data: StudyData, stored_path: str | None, new_path: str, day: str | None) -> str:
    """Merge one day of enrolment pings (``None``: all days) into the stored latest-state table by client_id.

    The stored state keeps each client's distinct days, so days can be applied in any
    order and a rerun of a day changes nothing.
    """
    update = H.latest_state_for_rows(data.enrolment_rows(day))
    if stored_path is None:
        merged = update
    else:
        merged = H.upsert_latest(data.spark.read.parquet(stored_path), update)
    merged.write.parquet(new_path)
    return new_path


def latest_with_last_day(data: StudyData, root: str, day: str) -> DataFrame:
    """Store the state before ``day``, merge ``day`` in as the next version, and return that."""
    start = upsert_latest_day(data.restrict(until=previous_day(day)), None, f"{root}/version=0", None)
    return read_latest(data, upsert_latest_day(data, start, f"{root}/version=1", day))


def read_latest(data: StudyData, path: str) -> DataFrame:
    """The latest-state table in its reporting columns."""
    return H.latest_state_view(data.spark.read.parquet(path))


def extend_history_day(profile: DataFrame, stored_path: str | None, new_path: str, day: str) -> str:
    """Extend the stored attribute history with the profile rows of a later day."""
    day_rows = profile.where(F.col("date") == F.lit(day))
    if stored_path is None:
        merged = H.client_attributes_history(day_rows)
    else:
        merged = H.extend_history(profile.sparkSession.read.parquet(stored_path), day_rows)
    merged.write.parquet(new_path)
    return new_path


def history_with_last_day(profile: DataFrame, root: str) -> DataFrame:
    """Store the history up to the last day of ``profile``, extend it by that day, and return what was stored."""
    spark = profile.sparkSession
    by_partition(profile).write.parquet(f"{root}/profile")  # read three times below
    profile = spark.read.parquet(f"{root}/profile")
    last = profile.agg(F.max("date")).first()[0]
    earlier = profile.where(F.col("date").isNull() | (F.col("date") < F.lit(last)))
    H.client_attributes_history(earlier).write.parquet(f"{root}/version=0")
    return spark.read.parquet(extend_history_day(profile, f"{root}/version=0", f"{root}/version=1", last))


def write_profile(data: StudyData, path: str, dedupe_enrolments: bool = False, compat: bool = False) -> str:
    """Replace the unpartitioned profile table (declared schema, one file); nothing is collected."""
    return write_snapshot(data.profile(dedupe_enrolments, compat), path, PROFILE_FILES)
