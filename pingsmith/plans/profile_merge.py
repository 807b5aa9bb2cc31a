"""Keep the profile table current by merging in one new submission day.

Every profile row depends only on its own client's pings and usage (the client's
first-seen day, lookback window, usage and events). A new day therefore changes
only the rows of clients that appear in that day's pings or usage partition: those
clients' profiles are recomputed from all their data up to the day, and replace
their stored rows; every other row is kept as stored. A client whose first-seen
day moves earlier is recomputed as a whole, so its lookback window is honoured.

Each merge writes a new table version next to the previous one; readers switch to
a version only after its write has committed, so no reader sees a half-merged table.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingsmith.operators.history import affected_clients, merge_profile
from pingsmith.sources.sinks import by_partition
from pingsmith.sources.study import StudyData


def previous_day(day: str) -> str:
    return (datetime.strptime(day, "%Y%m%d") - timedelta(days=1)).strftime("%Y%m%d")


def touched_clients(data: StudyData, day: str) -> DataFrame:
    """Clients with a ping submitted on ``day`` or a usage row in that day's partition."""
    pings = data.pings(day=day).select(F.col("clientId").alias("client_id"))
    usage = data.usage.where(F.col("submission_date_s3") == F.lit(day)).select("client_id")
    return affected_clients(pings, usage)


def merged_profile(data: StudyData, stored: DataFrame, day: str) -> DataFrame:
    """The stored profile with ``day``'s data merged in, equal to a rebuild up to ``day``."""
    upto = data.restrict(until=day)
    touched = touched_clients(upto, day)
    recomputed = upto.restrict(clients=touched).profile()
    return merge_profile(stored, recomputed, touched)


def upsert_day(data: StudyData, stored_path: str, new_path: str, day: str) -> str:
    """Merge ``day`` into the table at ``stored_path`` and write the result as a new version."""
    stored = data.spark.read.parquet(stored_path)
    by_partition(merged_profile(data, stored, day)).write.parquet(new_path)
    return new_path


def upsert_day_from_scratch(data: StudyData, root: str, day: str) -> DataFrame:
    """Build the profile from data before ``day``, merge ``day`` in, and return the merged version."""
    start = f"{root}/version=0"
    by_partition(data.restrict(until=previous_day(day)).profile()).write.parquet(start)
    merged = upsert_day(data, start, f"{root}/version=1", day)
    return data.spark.read.parquet(merged)
