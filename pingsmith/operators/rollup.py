"""The client-day profile: cohort, usage side, event side, their merge and reconciliation.

Plan shape::

    enrolments, experiment events -> per client-day partials -> first seen day
    usage (since) x first seen (salted join) -> cohort window -> usage_client_day
    per client-day partials (same exchanges) -> experiment_client_day
    usage_client_day FULL OUTER experiment_client_day on (client_id, date) -> profile

Every side is reduced to one row per key before it is joined, so no join multiplies
rows; a client that sends a large share of all data only adds partially aggregated
rows to the shuffles, and the one row-level join spreads it over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingsmith.functions import columns as C

SINCE = "20170101"
LOOKBACK_DAYS = 14

# Experiment event names counted by the profile, as (output column, exact event text).
EVENT_COUNTS = (
    ("addon_enabled", "enabled"),
    ("addon_disabled", "disabled"),
    ("test_enabled", "addonEnabled"),
    ("test_disabled", "addonDisabled"),
    ("test_installed", "addonInstalled"),
    ("test_uninstalled", "addonUninstalled"),
)

PROFILE_COLUMNS = [
    "client_id",
    "partner_client_id",
    "date",
    "has_addon",
    "addon_version",
    "channel",
    "os",
    "is_default_browser",
    "session_hours",
    "search_default",
    "search_counts",
    *[name for name, _ in EVENT_COUNTS],
]


def first_seen(enrolment_rows: DataFrame, experiment_rows: DataFrame) -> DataFrame:
    """Clients with both enrolment and experiment rows, with their first experiment day.

    The minimum is taken per client before the semi join, so the shuffle carries one
    partial row per client and task rather than every event.
    """
    first = (
        experiment_rows.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.min("date").alias("first_day"))
    )
    enrolled = enrolment_rows.where(F.col("client_id").isNotNull()).select("client_id").distinct()
    return first.join(enrolled, "client_id", "left_semi")


def in_lookback(first_day, day, lookback_days: int = LOOKBACK_DAYS):
    """Both days are valid yyyyMMdd dates and ``day`` is at most ``lookback_days`` before ``first_day``."""
    first, d = C.parse_day(first_day), C.parse_day(day)
    return first.isNotNull() & d.isNotNull() & (F.datediff(first, d) <= lookback_days)


# Buckets a client's usage rows are spread over when they meet the cohort.
SALT_BUCKETS = 16


def salted_join(
    rows: DataFrame, per_key: DataFrame, key: str, salt_of_row, buckets: int = SALT_BUCKETS, how: str = "inner"
) -> DataFrame:
    """Join of many rows per key with one row per key, spreading each key over buckets.

    Each row gets a deterministic bucket from ``salt_of_row`` (a hash of its own
    values, so a retried task assigns the same buckets); the one-row-per-key side is
    repeated once per bucket. A key holding a large share of ``rows`` is then joined
    by ``buckets`` tasks instead of one, and the result is the plain join (``how`` is
    "inner" or "left_semi").
    """
    salted = rows.withColumn("_bucket", F.pmod(salt_of_row, F.lit(buckets)))
    repeated = per_key.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(repeated, [key, "_bucket"], how).drop("_bucket")


def cohort_usage_window(
    usage_since: DataFrame, cohort: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Usage rows of cohort clients from ``lookback_days`` before their first day onward.

    Both days must be valid yyyyMMdd dates; there is no upper bound. The join is
    salted by a hash of each usage row's document and day, so one very active client
    does not end up in a single task.
    """
    salt = F.xxhash64(F.col("document_id"), F.col("submission_date_s3"), F.col("subsession_length"))
    joined = salted_join(usage_since, cohort, "client_id", salt)
    kept = joined.where(in_lookback(F.col("first_day"), F.col("submission_date"), lookback_days))
    return kept.select(
        "client_id",
        "first_day",
        "submission_date",
        "normalized_channel",
        "os",
        "is_default_browser",
        "subsession_length",
        "default_search_engine",
        "search_counts",
    )


USAGE_KEYS = ["client_id", "submission_date"]


def search_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Search counts summed per key and (engine, source), the last duplicate in a row
    winning and a NULL count read as 0 (totals of 0 or less kept).

    Totals are exact decimals, so corrupt counts cannot overflow the sum.
    """
    entries = rows.select(*keys, F.explode(C.search_entries(F.col("search_counts"))).alias("e"))
    return entries.groupBy(*keys, F.col("e.engine").alias("engine"), F.col("e.source").alias("source")).agg(
        C.exact_sum(F.col("e.count")).alias("searches")
    )


def positive_totals(sums: DataFrame) -> DataFrame:
    """Totals above 0, as bigint."""
    return sums.where(F.col("searches") > 0).withColumn("searches", C.as_bigint(F.col("searches")))


def search_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Like :func:`search_sums`, with totals of 0 or less dropped, as bigint."""
    return positive_totals(search_sums(rows, keys))


def search_map(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the (engine, source) -> searches map, entries in a fixed order."""
    entry = F.struct(F.struct("engine", "source").alias("key"), F.col("searches").alias("value"))
    return totals.groupBy(*keys).agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("search_counts")
    )


def usage_partials(rows: DataFrame) -> DataFrame:
    """Mergeable per (client_id, submission_date) aggregates of usage rows."""
    flag = F.col("is_default_browser")
    return rows.groupBy(*USAGE_KEYS).agg(
        F.max(F.struct("normalized_channel", "os", "default_search_engine")).alias("attrs"),
        F.count_if(flag).alias("n_true"),
        F.count_if(~flag).alias("n_false"),
        F.count_if(flag.isNull()).alias("n_null"),
        C.exact_sum(F.coalesce(F.col("subsession_length"), F.lit(0))).alias("seconds"),
    )


def usage_from_partials(partials: DataFrame, positive_totals: DataFrame) -> DataFrame:
    """The usage side's columns from usage partials and positive per-pair search totals."""
    maps = search_map(positive_totals, USAGE_KEYS)
    return _usage_columns(partials.join(maps, USAGE_KEYS, "left"), F.coalesce(F.col("search_counts"), C.empty_search_map()))


def _usage_columns(days: DataFrame, search_counts) -> DataFrame:
    return days.select(
        "client_id",
        "submission_date",
        F.col("attrs.normalized_channel").alias("channel"),
        F.col("attrs.os").alias("os"),
        C.mode_with_null(F.col("n_true"), F.col("n_false"), F.col("n_null")).alias("is_default_browser"),
        C.hours_from_seconds(F.col("seconds")).alias("session_hours"),
        F.col("attrs.default_search_engine").alias("search_default"),
        search_counts.alias("search_counts"),
    )


def usage_client_day(window_rows: DataFrame) -> DataFrame:
    """Reduce cohort usage rows to one row per (client_id, submission_date).

    Each row becomes one entry for itself and one for each of its search counts. Summing the
    entries up per engine and source, and the sums per client-day, gives the attributes and the
    search map from one read of the usage table.
    """
    flag = F.col("is_default_browser")
    attrs = F.struct("normalized_channel", "os", "default_search_engine")
    itself = F.struct(F.lit(True).alias("itself"), *(F.lit(None).cast(t).alias(n) for n, t in (("engine", "string"), ("source", "string"), ("count", "bigint"))))
    counts = F.transform(
        C.search_entries(F.col("search_counts")),
        lambda e: F.struct(F.lit(False).alias("itself"), e["engine"].alias("engine"), e["source"].alias("source"), e["count"].alias("count")),
    )
    entries = window_rows.select("*", F.explode(F.concat(F.array(itself), counts)).alias("e"))
    own = F.col("e.itself")
    sums = entries.groupBy(*USAGE_KEYS, own.alias("itself"), F.col("e.engine").alias("engine"), F.col("e.source").alias("source")).agg(
        F.max(F.when(own, attrs)).alias("attrs"),
        F.count_if(own & flag).alias("n_true"),
        F.count_if(own & ~flag).alias("n_false"),
        F.count_if(own & flag.isNull()).alias("n_null"),
        C.exact_sum(F.when(own, F.coalesce(F.col("subsession_length"), F.lit(0)))).alias("seconds"),
        C.exact_sum(F.col("e.count")).alias("searches"),
    )
    found = F.struct(F.struct("engine", "source").alias("key"), C.as_bigint(F.col("searches")).alias("value"))
    days = sums.groupBy(*USAGE_KEYS).agg(
        F.max("attrs").alias("attrs"),
        *(F.sum(n).alias(n) for n in ("n_true", "n_false", "n_null", "seconds")),
        F.sort_array(F.collect_list(F.when(~F.col("itself") & (F.col("searches") > 0), found))).alias("found"),
    )
    return _usage_columns(days, F.map_from_entries("found"))


EVENT_KEYS = ["client_id", "day"]


def enrolment_partials(enrolment_rows: DataFrame) -> DataFrame:
    """Per (client_id, day): enrolment rows and their greatest (has_addon, addon_version)."""
    return (
        enrolment_rows.where(F.col("client_id").isNotNull())
        .groupBy(*EVENT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_enrol"),
            F.max(F.struct("has_addon", "addon_version")).alias("enrol_attrs"),
        )
    )


def event_partials(experiment_rows: DataFrame) -> DataFrame:
    """Per (client_id, day): greatest partner ID, the six event counts and the earliest event date."""
    return (
        experiment_rows.where(F.col("client_id").isNotNull())
        .groupBy(*EVENT_KEYS)
        .agg(
            F.max("partner_client_id").alias("partner_client_id"),
            *[F.count_if(F.col("event") == F.lit(ev)).alias(name) for name, ev in EVENT_COUNTS],
            F.min("date").alias("first_date"),
        )
    )


def first_seen_from_partials(events: DataFrame, enrolments: DataFrame) -> DataFrame:
    first = events.groupBy("client_id").agg(F.min("first_date").alias("first_day"))
    return first.join(enrolments.select("client_id").distinct(), "client_id", "left_semi")


def event_side_from_partials(
    events: DataFrame, enrolments: DataFrame, dedupe_enrolments: bool = False, compat: bool = False
) -> DataFrame:
    """The event side from per client-day partials: pair counts are (enrolment rows) x (events)."""
    weight = F.lit(1).cast("bigint") if dedupe_enrolments else F.col("n_enrol")
    counts = []
    for name, _ in EVENT_COUNTS:
        source = "addon_disabled" if compat and name == "addon_enabled" else name
        counts.append((F.col(source) * weight).cast("bigint").alias(name))
    return events.join(enrolments, EVENT_KEYS).select(
        "client_id",
        "day",
        "partner_client_id",
        F.col("enrol_attrs.has_addon").alias("has_addon"),
        F.col("enrol_attrs.addon_version").alias("addon_version"),
        *counts,
    )


def experiment_client_day(
    enrolment_rows: DataFrame,
    experiment_rows: DataFrame,
    dedupe_enrolments: bool = False,
    compat: bool = False,
) -> DataFrame:
    """Event side of the profile: enrolments paired with experiment events per client and day.

    Every enrolment row of a client-day pairs with every experiment row of it, so a
    count over pairs is (enrolment rows) x (matching events), and the greatest
    (partner ID, has_addon, version) over pairs is the greatest partner ID with the
    greatest enrolment pair. Both sides are reduced to one row per (client_id, day)
    first and joined one to one; the pairs are never built. ``dedupe_enrolments``
    counts each client-day's enrolments once; ``compat`` makes ``addon_enabled``
    repeat the ``disabled`` count as the legacy table did.
    """
    return event_side_from_partials(
        event_partials(experiment_rows), enrolment_partials(enrolment_rows), dedupe_enrolments, compat
    )


def profile_with_sides(usage_side: DataFrame, event_side: DataFrame) -> DataFrame:
    """Full outer merge of the two sides on (client_id, date), with flags for which side matched."""
    u = usage_side.withColumnRenamed("submission_date", "date").withColumn("in_usage", F.lit(True))
    v = event_side.withColumnRenamed("day", "date").withColumn("in_events", F.lit(True))
    merged = u.join(v, ["client_id", "date"], "full_outer")
    return merged.select(
        *[
            F.coalesce(F.col(c), C.empty_search_map()).alias(c) if c == "search_counts" else F.col(c)
            for c in PROFILE_COLUMNS
        ],
        F.coalesce(F.col("in_usage"), F.lit(False)).alias("in_usage"),
        F.coalesce(F.col("in_events"), F.lit(False)).alias("in_events"),
    )


def profile_daily(usage_side: DataFrame, event_side: DataFrame) -> DataFrame:
    """One profile row per (client_id, date) found on either side."""
    return profile_with_sides(usage_side, event_side).select(*PROFILE_COLUMNS)


def reconcile(usage_side: DataFrame, event_side: DataFrame) -> DataFrame:
    """Per date: profile rows, rows per side, overlap and distinct clients, in one aggregation."""
    merged = profile_with_sides(usage_side, event_side)
    return merged.groupBy("date").agg(
        F.count(F.lit(1)).alias("profile_rows"),
        F.count_if("in_usage").alias("usage_rows"),
        F.count_if("in_events").alias("event_rows"),
        F.count_if(F.col("in_usage") & F.col("in_events")).alias("overlap_rows"),
        F.count_distinct("client_id").alias("clients"),
    )
