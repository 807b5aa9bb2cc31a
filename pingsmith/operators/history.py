"""Client state over time: change history, latest-state upserts and version changes.

Per-client windows here run over one row per client and day (after aggregation),
so a window partition is bounded by the number of days, whatever a client sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# ---------------------------------------------------------------- attribute history


def client_attributes_history(profile: DataFrame) -> DataFrame:
    """Maximal runs of equal (channel, os) per client over its profile days (NULL equal to NULL)."""
    rows = profile.where(F.col("channel").isNotNull() | F.col("os").isNotNull()).select(
        "client_id", "date", "channel", "os"
    )
    w = Window.partitionBy("client_id").orderBy("date")
    same = F.col("channel").eqNullSafe(F.lag("channel").over(w)) & F.col("os").eqNullSafe(F.lag("os").over(w))
    starts = rows.withColumn("new_run", F.when(F.lag("date").over(w).isNull() | ~same, 1).otherwise(0))
    runs = starts.withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = runs.groupBy("client_id", "run").agg(
        F.first("channel").alias("channel"),
        F.first("os").alias("os"),
        F.min("date").alias("valid_from"),
        F.max("date").alias("valid_to"),
    )
    last = Window.partitionBy("client_id")
    return periods.withColumn("is_current", F.col("run") == F.max("run").over(last)).select(
        "client_id", "channel", "os", "valid_from", "valid_to", "is_current"
    )


def extend_history(history: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Merge one later day of profile rows into a stored history.

    A client whose (channel, os) is unchanged extends its current period to the new
    day; a changed client closes its current period and opens a new one; a new
    client starts its first period. Other periods are kept as they are. A day before the
    end of a client's current period would rewrite its past, so the job fails on it.
    """
    new = day_rows.where(F.col("channel").isNotNull() | F.col("os").isNotNull()).select(
        "client_id", F.col("date").alias("d"), F.col("channel").alias("n_channel"), F.col("os").alias("n_os")
    )
    current = history.where("is_current")
    closed = history.where(~F.col("is_current"))
    merged = current.join(new, "client_id", "full_outer")
    too_early = F.raise_error(F.concat(F.lit("day "), F.col("d"), F.lit(" is before the stored history's end")))
    merged = merged.withColumn("d", F.when(F.col("d") < F.col("valid_to"), too_early.cast("string")).otherwise(F.col("d")))
    same = F.col("channel").eqNullSafe(F.col("n_channel")) & F.col("os").eqNullSafe(F.col("n_os"))
    has_new, has_old = F.col("d").isNotNull(), F.col("is_current").isNotNull()
    cols = ["client_id", "channel", "os", "valid_from", "valid_to", "is_current"]
    kept = merged.where(has_old & (~has_new | same)).select(
        "client_id", "channel", "os", "valid_from",
        F.when(has_new, F.col("d")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    closing = merged.where(has_old & has_new & ~same).select(
        "client_id", "channel", "os", "valid_from", "valid_to", F.lit(False).alias("is_current")
    )
    opening = merged.where(has_new & (~has_old | ~same)).select(
        "client_id",
        F.col("n_channel").alias("channel"),
        F.col("n_os").alias("os"),
        F.col("d").alias("valid_from"),
        F.col("d").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return closed.select(*cols).unionByName(kept).unionByName(closing).unionByName(opening)


# ------------------------------------------------------------- latest client state

LATEST_ATTRS = ("geo", "locale", "channel", "os", "addon_version")


def latest_state_for_rows(enrolment_rows: DataFrame) -> DataFrame:
    """Per client: the last day, the greatest attribute tuple on that day and the days seen.

    Stored state keeps the distinct days as an array, so an upsert of any day in any
    order, or a rerun, merges to the same table.
    """
    rows = enrolment_rows.where(F.col("client_id").isNotNull())
    per_day = rows.groupBy("client_id", "day").agg(F.max(F.struct(*LATEST_ATTRS)).alias("attrs"))
    return per_day.groupBy("client_id").agg(
        F.max("day").alias("last_seen"),
        F.max_by("attrs", "day").alias("attrs"),
        F.array_sort(F.collect_set("day")).alias("days"),
    )


def upsert_latest(stored: DataFrame, update: DataFrame) -> DataFrame:
    """Merge state rows by client_id: latest day wins, equal days keep the greater tuple."""
    s = stored.select("client_id", *[F.col(c).alias(f"s_{c}") for c in ("last_seen", "attrs", "days")])
    u = update.select("client_id", *[F.col(c).alias(f"u_{c}") for c in ("last_seen", "attrs", "days")])
    m = s.join(u, "client_id", "full_outer")
    s_day, u_day = F.col("s_last_seen"), F.col("u_last_seen")
    attrs = (
        F.when(s_day.isNull(), F.col("u_attrs"))
        .when(u_day.isNull(), F.col("s_attrs"))
        .when(u_day > s_day, F.col("u_attrs"))
        .when(s_day > u_day, F.col("s_attrs"))
        .otherwise(F.greatest("s_attrs", "u_attrs"))
    )
    days = F.array_sort(F.array_union(F.coalesce("s_days", F.array()), F.coalesce("u_days", F.array())))
    return m.select(
        "client_id",
        F.greatest(s_day, u_day).alias("last_seen"),
        attrs.alias("attrs"),
        days.alias("days"),
    )


def latest_state_view(state: DataFrame) -> DataFrame:
    return state.select(
        "client_id",
        "last_seen",
        *[F.col(f"attrs.{c}").alias(c) for c in LATEST_ATTRS],
        F.size("days").cast("bigint").alias("days_seen"),
    )


def client_latest(enrolment_rows: DataFrame) -> DataFrame:
    return latest_state_view(latest_state_for_rows(enrolment_rows))


# --------------------------------------------------------------- version changes


def version_changes(enrolment_rows: DataFrame) -> DataFrame:
    per_day = (
        enrolment_rows.where(F.col("client_id").isNotNull() & F.col("addon_version").isNotNull())
        .groupBy("client_id", "day")
        .agg(F.max("addon_version").alias("version"))
    )
    w = Window.partitionBy("client_id").orderBy("day")
    prev = per_day.withColumn("from_version", F.lag("version").over(w))
    return prev.where(F.col("from_version").isNotNull() & (F.col("from_version") != F.col("version"))).select(
        "client_id", "day", "from_version", F.col("version").alias("to_version")
    )


# ------------------------------------------------------------- profile merge


def affected_clients(*client_frames: DataFrame) -> DataFrame:
    """Distinct non-NULL client IDs touched by a new day's inputs."""
    ids = None
    for df in client_frames:
        part = df.select("client_id").where(F.col("client_id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def merge_profile(stored: DataFrame, recomputed: DataFrame, clients: DataFrame) -> DataFrame:
    """Replace the profile rows of the touched clients with their recomputed rows.

    A client's profile rows depend only on that client's pings and usage, so rows of
    untouched clients keep their stored values.
    """
    kept = stored.join(clients, "client_id", "left_anti")
    return kept.unionByName(recomputed)
