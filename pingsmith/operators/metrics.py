"""Daily and per-segment reports over the study tables and the usage table.

All are single declarative aggregations (with partial aggregation before the
shuffle); joins are on one-row-per-key sides, so no report multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingsmith.functions import columns as C
from pingsmith.operators.rollup import positive_totals, salted_join, search_sums, search_totals



def _has_client() -> F.Column:
    return F.col("client_id").isNotNull()


def enrolled_daily_active(usage: DataFrame, cohort: DataFrame) -> DataFrame:
    """Distinct active clients per usage day and how many are in the cohort."""
    active = usage.where(_has_client()).select(F.col("submission_date_s3").alias("day"), "client_id").distinct()
    members = cohort.select("client_id", F.lit(True).alias("in_cohort"))
    tagged = active.join(members, "client_id", "left")
    days = usage.select(F.col("submission_date_s3").alias("day")).distinct()
    counts = tagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_clients"),
        F.count_if(F.col("in_cohort")).alias("cohort_active"),
    )
    out = days.join(counts, "day", "left").select(
        "day",
        F.coalesce("active_clients", F.lit(0)).cast("bigint").alias("active_clients"),
        F.coalesce("cohort_active", F.lit(0)).cast("bigint").alias("cohort_active"),
    )
    return out.withColumn("cohort_share", C.ratio(F.col("cohort_active"), F.col("active_clients")))


def event_counts_daily(experiment_rows: DataFrame) -> DataFrame:
    """Rows and distinct clients per (day, exact event text)."""
    return experiment_rows.groupBy("day", "event").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("client_id").alias("clients")
    )


def addon_version_share(enrolment_rows: DataFrame) -> DataFrame:
    """Per day and add-on version, distinct enrolled clients and their share of that day's clients."""
    rows = enrolment_rows.where(_has_client())
    per_version = rows.groupBy("day", "addon_version").agg(F.count_distinct("client_id").alias("clients"))
    per_day = rows.groupBy("day").agg(F.count_distinct("client_id").alias("day_clients"))
    return per_version.join(per_day, "day").select(
        "day", "addon_version", "clients", C.ratio(F.col("clients"), F.col("day_clients")).alias("share")
    )


def enrolment_retention(cohort: DataFrame, usage: DataFrame, max_offset: int = 14) -> DataFrame:
    """Share of each first-day cohort with usage on each of the days 0..max_offset after it.

    Usage is reduced to distinct (client, day) before the join, and each row keeps
    only offsets in range, so the join emits at most one row per client and offset.
    """
    first = cohort.select("client_id", "first_day", C.parse_day(F.col("first_day")).alias("d0")).where(
        F.col("d0").isNotNull()
    )
    active = usage.where(_has_client()).select("client_id", C.parse_day(F.col("submission_date_s3")).alias("d")).distinct()
    hits = (
        active.join(first, "client_id")
        .select("client_id", "first_day", F.datediff("d", "d0").alias("offset"))
        .where((F.col("offset") >= 0) & (F.col("offset") <= max_offset))
        .groupBy("first_day", "offset")
        .agg(F.count_distinct("client_id").alias("retained"))
    )
    sizes = first.groupBy("first_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = sizes.select("first_day", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("offset"))
    return offsets.join(hits, ["first_day", "offset"], "left").select(
        "first_day",
        F.col("offset").cast("bigint").alias("offset"),
        "cohort_size",
        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
        C.ratio(F.coalesce("retained", F.lit(0)), F.col("cohort_size")).alias("rate"),
    )


def uninstall_rate_by_version(experiment_rows: DataFrame) -> DataFrame:
    """Per add-on version, distinct clients and those that sent an uninstall event."""
    rows = experiment_rows.where(_has_client())
    uninstall = F.when(F.col("event") == F.lit("addonUninstalled"), F.col("client_id"))
    agg = rows.groupBy("addon_version").agg(
        F.count_distinct("client_id").alias("clients"), F.count_distinct(uninstall).alias("uninstalled")
    )
    return agg.withColumn("rate", C.ratio(F.col("uninstalled"), F.col("clients")))


def search_entry_point_metrics(typed: DataFrame) -> DataFrame:
    """Per partner-log entry point: rows, searches, autocompletes, mean query length and landing position."""
    return typed.groupBy("entry_point").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_search").alias("searches"),
        F.count_if("autocompleted").alias("autocompleted"),
        F.avg("final_query_length").cast("double").alias("mean_query_length"),
        F.avg("landing_position").cast("double").alias("mean_landing_position"),
    )


def search_log_daily(typed: DataFrame) -> DataFrame:
    """Partner log volume by UTC day of the start time (epoch milliseconds)."""
    return (
        typed.withColumn("day", C.epoch_millis_day(F.col("date")))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("partner_client_id").alias("partner_clients"),
            F.count_if("is_search").alias("searches"),
        )
    )


def _hours(c) -> F.Column:
    return C.hours_from_seconds(C.exact_sum(F.coalesce(c, F.lit(0))))


def session_hours_by_channel_os(usage: DataFrame) -> DataFrame:
    """Usage rows, distinct clients and hours per release channel and operating system."""
    agg = usage.groupBy(F.col("normalized_channel").alias("channel"), "os").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("client_id").alias("clients"),
        _hours(F.col("subsession_length")).alias("hours"),
    )
    return agg.withColumn("hours_per_client", C.ratio(F.col("hours"), F.col("clients")))


def default_browser_share(usage: DataFrame) -> DataFrame:
    """Per usage day: rows with a known default-browser flag, rows where it is true, their share and clients."""
    flag = F.col("is_default_browser")
    agg = usage.groupBy(F.col("submission_date_s3").alias("day")).agg(
        F.count_if(flag.isNotNull()).alias("known_rows"),
        F.count_if(flag).alias("default_rows"),
        F.count_distinct(F.when(flag, F.col("client_id"))).alias("default_clients"),
    )
    return agg.select(
        "day", "known_rows", "default_rows", C.ratio(F.col("default_rows"), F.col("known_rows")).alias("row_share"), "default_clients"
    )


def engine_search_totals_daily(usage: DataFrame) -> DataFrame:
    """Searches and distinct clients per (day, engine, source), totals of 0 or less dropped."""
    per_client = search_sums(usage.withColumnRenamed("submission_date_s3", "day"), ["day", "client_id"])
    agg = per_client.groupBy("day", "engine", "source").agg(
        F.sum("searches").alias("searches"), F.count_distinct("client_id").alias("clients")
    )
    return positive_totals(agg).select("day", "engine", "source", "searches", "clients")


def container_usage_daily(container_rows: DataFrame) -> DataFrame:
    """Per day: container-study events, distinct container users, mean and largest container count, tab clicks."""
    return container_rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("uuid").alias("users"),
        F.avg("totalContainersCount").cast("double").alias("mean_containers"),
        F.max("totalContainersCount").alias("max_containers"),
        C.as_bigint(F.coalesce(C.exact_sum(F.col("clickedContainerTabCount")), F.lit(0))).alias("container_tab_clicks"),
    )


def container_event_sources(container_rows: DataFrame) -> DataFrame:
    """Container-study events and users per (event source, event), with each pair's share of all events."""
    total = container_rows.agg(F.count(F.lit(1))).scalar()
    agg = container_rows.groupBy(F.col("eventSource").alias("event_source"), "event").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("uuid").alias("users")
    )
    return agg.select("event_source", "event", "events", "users", C.ratio(F.col("events"), total).alias("share"))


def _map_total(m) -> F.Column:
    """Sum of a map's values as an exact decimal."""
    zero = F.lit(0).cast("decimal(38,0)")
    return F.aggregate(F.map_values(m), zero, lambda acc, v: acc + v.cast("decimal(38,0)"))


def profile_weekly(profile: DataFrame) -> DataFrame:
    """Profile rows rolled up to one row per client and calendar week (weeks start on Monday)."""
    d = C.parse_day(F.col("date"))
    rows = profile.where(d.isNotNull()).withColumn("week", C.format_day(F.date_trunc("week", d).cast("date")))
    any_true = F.max(F.col("has_addon").cast("int"))
    return rows.groupBy("client_id", "week").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("session_hours").alias("session_hours"),
        C.as_bigint(F.sum(_map_total(F.col("search_counts")))).alias("searches"),
        F.sum("test_installed").alias("installs"),
        F.sum("test_uninstalled").alias("uninstalls"),
        F.when(any_true == 1, True).when(any_true == 0, False).alias("has_addon"),
    ).select(
        "client_id", "week", "days", "session_hours",
        F.coalesce("searches", F.lit(0)).cast("bigint").alias("searches"),
        "installs", "uninstalls", "has_addon",
    )


def client_lifetime(profile: DataFrame) -> DataFrame:
    """One summary row per profiled client: first and last day, days, hours, searches and whether it uninstalled."""
    return profile.groupBy("client_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("profile_days"),
        F.count("session_hours").alias("usage_days"),
        F.coalesce(F.sum("session_hours"), F.lit(0.0)).alias("total_hours"),
        C.as_bigint(F.coalesce(F.sum(_map_total(F.col("search_counts"))), F.lit(0))).alias("total_searches"),
        F.coalesce(F.max(F.col("test_uninstalled") > 0), F.lit(False)).alias("uninstalled"),
    )


def partner_id_map(experiment_rows: DataFrame) -> DataFrame:
    """Distinct (client, partner ID) pairs with first and last day and event count."""
    ok = (F.length("client_id") > 0) & (F.length("partner_client_id") > 0)
    return experiment_rows.where(ok).groupBy("client_id", "partner_client_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("events")
    )


def partner_search_activity(typed: DataFrame, id_map: DataFrame) -> DataFrame:
    """Partner searches per telemetry client and UTC day, through decrypted partner IDs.

    The log is first reduced to counts per (partner ID, day), and the map to one row
    per (client, partner ID), so a search row's match with every map row becomes a
    multiplication of counts after an equi-join of two pre-aggregated sides. The clients
    that share a partner ID are spread over several tasks.
    """
    per_partner = (
        typed.where(F.col("partner_client_id").isNotNull())
        .withColumn("day", C.epoch_millis_day(F.col("date")))
        .where(F.col("day").isNotNull())
        .groupBy("partner_client_id", "day")
        .agg(
            F.count(F.lit(1)).alias("selections"),
            F.count_if("is_search").alias("searches"),
            F.count_if("autocompleted").alias("autocompleted"),
        )
    )
    links = id_map.select("client_id", "partner_client_id")
    return (
        salted_join(links, per_partner, "partner_client_id", F.xxhash64("client_id"))
        .groupBy("client_id", "day")
        .agg(
            F.sum("selections").cast("bigint").alias("selections"),
            F.sum("searches").cast("bigint").alias("searches"),
            F.sum("autocompleted").cast("bigint").alias("autocompleted"),
        )
    )


def enrolled_vs_other_usage(usage: DataFrame, cohort: DataFrame) -> DataFrame:
    """Daily clients and hours for the cohort and for everyone else.

    Usage is reduced to one row per (day, client) before it meets the cohort, so a
    client with a large share of the rows adds one row per day to the join.
    """
    per_client = usage.where(_has_client()).groupBy(F.col("submission_date_s3").alias("day"), "client_id").agg(
        C.exact_sum(F.coalesce(F.col("subsession_length"), F.lit(0))).alias("seconds")
    )
    members = cohort.select("client_id", F.lit("cohort").alias("cohort"))
    tagged = per_client.join(members, "client_id", "left")
    agg = tagged.groupBy("day", F.coalesce("cohort", F.lit("other")).alias("cohort")).agg(
        F.count(F.lit(1)).alias("clients"), C.hours_from_seconds(F.sum("seconds")).alias("hours")
    )
    return agg.withColumn("hours_per_client", C.ratio(F.col("hours"), F.col("clients")))


def top_engines_daily(engine_totals: DataFrame, k: int = 3) -> DataFrame:
    """The k engines with most searches per day; ties by engine text (binary order)."""
    per_engine = (
        engine_totals.where(F.col("engine").isNotNull())
        .groupBy("day", "engine")
        .agg(C.as_bigint(C.exact_sum(F.col("searches"))).alias("searches"))
    )
    w = Window.partitionBy("day").orderBy(F.col("searches").desc(), F.col("engine").asc())
    ranked = per_engine.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "engine", "searches")


def enrolment_geo(enrolment_rows: DataFrame) -> DataFrame:
    """Distinct enrolled clients per country code and their share of all enrolled clients."""
    rows = enrolment_rows.where(_has_client())
    total = rows.agg(F.count_distinct("client_id")).scalar()
    per_geo = rows.groupBy("geo").agg(F.count_distinct("client_id").alias("clients"))
    return per_geo.select("geo", "clients", C.ratio(F.col("clients"), total).alias("share"))


# Funnel stages after enrolment and the exact event text that marks each.
FUNNEL_STAGES = (("installed", "addonInstalled"), ("enabled", "addonEnabled"), ("uninstalled", "addonUninstalled"))


def addon_funnel(enrolment_rows: DataFrame, experiment_rows: DataFrame) -> DataFrame:
    """Enrolled clients and those of them that installed, enabled and uninstalled the add-on."""
    enrolled = enrolment_rows.where(_has_client()).select("client_id").distinct()
    flags = (
        experiment_rows.where(_has_client())
        .groupBy("client_id")
        .agg(*[F.max(F.col("event") == F.lit(ev)).alias(stage) for stage, ev in FUNNEL_STAGES])
    )
    per_client = enrolled.join(flags, "client_id", "left")
    totals = per_client.agg(
        F.count(F.lit(1)).alias("enrolled"),
        *[F.count_if(F.col(stage)).alias(stage) for stage, _ in FUNNEL_STAGES],
    )
    names = ["enrolled"] + [s for s, _ in FUNNEL_STAGES]
    stacked = totals.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).alias("clients")) for n in names])).alias("s"),
        F.col("enrolled"),
    )
    return stacked.select(
        F.col("s.stage").alias("stage"),
        F.col("s.clients").cast("bigint").alias("clients"),
        C.ratio(F.col("s.clients"), F.col("enrolled")).alias("share"),
    )


def time_to_uninstall(cohort: DataFrame, experiment_rows: DataFrame) -> DataFrame:
    """Days from each cohort client's first experiment day to its first uninstall event."""
    first_uninstall = (
        experiment_rows.where(_has_client() & (F.col("event") == F.lit("addonUninstalled")))
        .groupBy("client_id")
        .agg(F.min("day").alias("uninstall_day"))
    )
    return cohort.join(first_uninstall, "client_id").select(
        "client_id",
        "first_day",
        "uninstall_day",
        F.datediff(C.parse_day(F.col("uninstall_day")), C.parse_day(F.col("first_day"))).cast("bigint").alias("days"),
    )


def lapsed_clients(cohort: DataFrame, usage: DataFrame, min_days: int = 7) -> DataFrame:
    """Cohort clients whose last usage is missing or at least ``min_days`` before the end of the usage data."""
    end_day = usage.agg(F.max("submission_date_s3")).scalar()
    last = usage.where(_has_client()).groupBy("client_id").agg(F.max("submission_date_s3").alias("last_usage"))
    rows = cohort.join(last, "client_id", "left")
    days = F.datediff(C.parse_day(end_day), C.parse_day(F.col("last_usage"))).cast("bigint")
    return rows.select("client_id", "first_day", "last_usage", days.alias("days_since")).where(
        F.col("last_usage").isNull() | (F.col("days_since") >= min_days)
    )


def session_counts_daily(experiment_rows: DataFrame) -> DataFrame:
    """Per client and day: distinct sessions and subsessions, experiment events and events per session."""
    agg = experiment_rows.where(_has_client()).groupBy("client_id", "day").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("subsession_id").alias("subsessions"),
        F.count(F.lit(1)).alias("events"),
    )
    return agg.withColumn("events_per_session", C.ratio(F.col("events"), F.col("sessions")))


def new_enrolments_daily(cohort: DataFrame) -> DataFrame:
    """New cohort clients per first experiment day and the running total."""
    per_day = cohort.where(F.col("first_day").isNotNull()).groupBy("first_day").agg(
        F.count(F.lit(1)).alias("new_clients")
    )
    # One row per distinct first day: a small, day-bounded window.
    w = Window.orderBy("first_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_clients", F.sum("new_clients").over(w).cast("bigint"))


def rolling_active_7d(usage: DataFrame, days: int = 7) -> DataFrame:
    """Distinct clients over the seven days ending on each valid usage day.

    A client counts from an active day until ``days`` later. Where these spans touch they are one,
    so each client only adds a mark where a span begins and one where it has ended; the
    running total of the marks, over one row per day, is the number of clients.
    """
    client = F.when(_has_client(), F.col("client_id")).alias("client_id")
    active = usage.select(client, C.parse_day(F.col("submission_date_s3")).alias("d")).where("d IS NOT NULL").distinct()
    own = Window.partitionBy("client_id").orderBy("d")
    known = F.col("client_id").isNotNull()
    apart = lambda earlier, later: (known & F.coalesce(F.datediff(later, earlier) > days, F.lit(True))).cast("bigint")
    spans = active.select("d", known.cast("bigint").alias("one"), apart(F.lag("d").over(own), F.col("d")).alias("begins"), apart(F.col("d"), F.lead("d").over(own)).alias("ends"))
    mark = lambda day, seen, one, change: F.struct(day.alias("w"), F.lit(seen).alias("seen"), one.alias("one"), change.alias("change"))
    marks = F.array(
        mark(F.col("d"), True, F.col("one"), F.col("begins")),
        mark(F.date_add("d", days), False, F.lit(0).cast("bigint"), -F.col("ends")),
    )
    per_day = spans.select(F.inline(marks)).groupBy("w").agg(F.bool_or("seen").alias("seen"), F.sum("one").alias("c1"), F.sum("change").alias("change"))
    totals = per_day.withColumn("c7", F.sum("change").over(Window.orderBy("w"))).where("seen")
    return totals.select(
        C.format_day(F.col("w")).alias("day"),
        F.col("c1").alias("clients_1d"),
        F.col("c7").alias("clients_7d"),
        C.ratio(F.col("c1"), F.col("c7")).alias("stickiness"),
    )


def noisy_clients(pings: DataFrame, share: float = 0.05, minimum: int = 10) -> DataFrame:
    """(day, client) pairs sending more than ``minimum`` pings and more than ``share`` of the day's pings."""
    day_totals = pings.groupBy("submissionDate").agg(F.count(F.lit(1)).alias("day_pings"))
    per_client = (
        pings.where(F.length("clientId") > 0)
        .groupBy("submissionDate", "clientId")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.count_distinct("documentId").alias("documents"),
            F.count_distinct("docType").alias("doc_types"),
        )
    )
    joined = per_client.join(day_totals, "submissionDate")
    return joined.where(
        (F.col("pings") > minimum) & (F.col("pings") > F.col("day_pings") * F.lit(share))
    ).select(
        F.col("submissionDate").alias("submission_date"),
        F.col("clientId").alias("client_id"),
        "pings",
        "documents",
        "doc_types",
        C.ratio(F.col("pings"), F.col("day_pings")).alias("share"),
    )


def partner_vs_telemetry_searches(partner_activity: DataFrame, flat_counts: DataFrame) -> DataFrame:
    """Per client and day: partner-log searches, browser-reported searches and their difference."""
    telemetry = flat_counts.groupBy("client_id", "day").agg(
        C.as_bigint(C.exact_sum(F.col("searches"))).alias("telemetry_searches")
    )
    partner = partner_activity.select("client_id", "day", F.col("searches").alias("partner_searches"))
    merged = partner.join(telemetry, ["client_id", "day"], "full_outer")
    p = F.coalesce("partner_searches", F.lit(0)).cast("bigint")
    t = F.coalesce("telemetry_searches", F.lit(0)).cast("bigint")
    return merged.select("client_id", "day", p.alias("partner_searches"), t.alias("telemetry_searches"), (t - p).alias("difference"))


def search_counts_flat(usage: DataFrame) -> DataFrame:
    """Searches per client, usage day, engine and source (totals of 0 or less dropped)."""
    rows = usage.where(_has_client()).withColumnRenamed("submission_date_s3", "day")
    return search_totals(rows, ["client_id", "day"])


def enrolment_cube(enrolment_rows: DataFrame) -> DataFrame:
    """Distinct enrolled clients for every subset of (geo, channel, os), with total flags."""
    rows = enrolment_rows.where(_has_client()).select("geo", "channel", "os", "client_id").distinct()
    agg = rows.cube("geo", "channel", "os").agg(
        F.grouping("geo").cast("boolean").alias("geo_total"),
        F.grouping("channel").cast("boolean").alias("channel_total"),
        F.grouping("os").cast("boolean").alias("os_total"),
        F.count_distinct("client_id").alias("clients"),
    )
    return agg.select("geo", "channel", "os", "geo_total", "channel_total", "os_total", "clients")


def addon_penetration_daily(pings: DataFrame, addon_id: str) -> DataFrame:
    """Per submission day: distinct clients and those whose environment lists the study add-on."""
    rows = pings.where(F.length("clientId") > 0)
    has = F.coalesce(C.map_has_key(F.col("environment.addons.activeAddons"), addon_id), F.lit(False))
    agg = rows.groupBy(F.col("submissionDate").alias("day")).agg(
        F.count_distinct("clientId").alias("clients"),
        F.count_distinct(F.when(has, F.col("clientId"))).alias("with_addon"),
    )
    return agg.withColumn("share", C.ratio(F.col("with_addon"), F.col("clients")))


def event_timing_client_day(experiment_rows: DataFrame) -> DataFrame:
    """Per client and server day: events, events with a valid client clock, its first and last time, late events."""
    t = C.parse_iso_millis(F.col("client_timestamp"))
    rows = experiment_rows.where(_has_client()).withColumn("t", t)
    late = C.iso_millis_utc_date(F.col("client_timestamp")) < C.parse_day(F.col("day"))
    return rows.groupBy("client_id", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("t").alias("timed"),
        F.min("t").alias("first_client_time"),
        F.max("t").alias("last_client_time"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_events"),
    )


def partner_link_coverage_daily(experiment_rows: DataFrame, typed_log: DataFrame) -> DataFrame:
    """Per submission day: experiment events, events carrying a partner ID, distinct
    partner IDs, and how many of those IDs occur in the partner's search log.

    Tracks whether telemetry and the partner log can still be joined (a wrong key or
    a format change shows up as a falling linked share).
    """
    has_id = F.length("partner_client_id") > 0
    logged = (
        typed_log.where(has_id).select("partner_client_id").distinct().withColumn("in_log", F.lit(True))
    )
    events = experiment_rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.coalesce(has_id, F.lit(False))).alias("events_with_partner")
    )
    ids = experiment_rows.where(has_id).select("day", "partner_client_id").distinct()
    linked = (
        ids.join(logged, "partner_client_id", "left")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("partner_ids"), F.count_if(F.col("in_log")).alias("linked_ids"))
    )
    out = events.join(linked, "day", "left").select(
        "day",
        "events",
        "events_with_partner",
        F.coalesce("partner_ids", F.lit(0)).cast("bigint").alias("partner_ids"),
        F.coalesce("linked_ids", F.lit(0)).cast("bigint").alias("linked_ids"),
    )
    return out.withColumn("linked_share", C.ratio(F.col("linked_ids"), F.col("partner_ids")))


def enrolment_to_event_lag(enrolment_rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per cohort client: its first enrolment ping's day, its first experiment day and
    the days between them (NULL when either is not a valid day; negative when events
    were reported before the enrolment arrived)."""
    first_enrolment = (
        enrolment_rows.where(_has_client()).groupBy("client_id").agg(F.min("day").alias("first_enrolment_day"))
    )
    lag = F.datediff(C.parse_day(F.col("first_day")), C.parse_day(F.col("first_enrolment_day")))
    return cohort.join(first_enrolment, "client_id").select(
        "client_id", "first_enrolment_day", "first_day", lag.cast("bigint").alias("lag_days")
    )


def engine_share_cohort_vs_other(usage: DataFrame, cohort: DataFrame) -> DataFrame:
    """Daily searches per engine for cohort clients and for everyone else, with each
    engine's share of its group's searches that day.

    Searches are counted as in the engine totals (last duplicate in a row wins, NULL
    counts are 0, NULL engines left out) and reduced per client, day and engine
    before the cohort flag is attached; groups with no positive total are dropped.
    """
    per_client = search_sums(usage.where(_has_client()).withColumnRenamed("submission_date_s3", "day"), ["day", "client_id"])
    per_client = per_client.where(F.col("engine").isNotNull())
    members = cohort.select("client_id", F.lit("cohort").alias("cohort"))
    tagged = per_client.join(members, "client_id", "left").withColumn("cohort", F.coalesce("cohort", F.lit("other")))
    totals = positive_totals(tagged.groupBy("day", "cohort", "engine").agg(F.sum("searches").alias("searches")))
    # One row per engine within a (day, group): a small window.
    group = Window.partitionBy("day", "cohort")
    return totals.select(
        "day", "cohort", "engine", "searches", C.ratio(F.col("searches"), F.sum("searches").over(group)).alias("share")
    )


def usage_before_after_first_day(cohort: DataFrame, usage: DataFrame, days: int = 7) -> DataFrame:
    """Per cohort client with a valid first day: usage days and hours in the ``days``
    days before the first experiment day and in the ``days`` days from it on."""
    first = cohort.select("client_id", "first_day", C.parse_day(F.col("first_day")).alias("d0")).where(
        F.col("d0").isNotNull()
    )
    daily = (
        usage.where(_has_client())
        .groupBy("client_id", C.parse_day(F.col("submission_date_s3")).alias("d"))
        .agg(C.exact_sum(F.coalesce(F.col("subsession_length"), F.lit(0))).alias("seconds"))
    )
    offset = F.datediff("d", "d0")
    before = (offset < 0) & (offset >= -days)
    after = (offset >= 0) & (offset < days)
    joined = first.join(daily, "client_id", "left")
    agg = joined.groupBy("client_id", "first_day").agg(
        F.count_if(before).alias("days_before"),
        C.hours_from_seconds(F.coalesce(F.sum(F.when(before, F.col("seconds"))), F.lit(0))).alias("hours_before"),
        F.count_if(after).alias("days_after"),
        C.hours_from_seconds(F.coalesce(F.sum(F.when(after, F.col("seconds"))), F.lit(0))).alias("hours_after"),
    )
    return agg


SESSION_GAP_MS = 30 * 60 * 1000


def partner_search_sessions(typed: DataFrame) -> DataFrame:
    """Search-log rows of each partner client grouped into sessions with no pause over half an hour.

    Rows within one half-hour slot always share a session, so slots are added up before the
    window: a partner client with very many rows brings it one row per slot. Rows without a
    partner client or a whole-number time are left out.
    """
    rows = typed.withColumn("t", C.lenient_int(F.col("date"))).where("partner_client_id IS NOT NULL AND t IS NOT NULL")
    slots = rows.groupBy("partner_client_id", F.expr(f"t DIV {SESSION_GAP_MS}").alias("slot"), (F.col("t") < 0).alias("before_1970")).agg(
        F.min("t").alias("first"),
        F.max("t").alias("last"),
        F.count(F.lit(1)).alias("selections"),
        F.count_if("is_search").alias("searches"),
        F.count_if("autocompleted").alias("autocompleted"),
    )
    in_order = Window.partitionBy("partner_client_id").orderBy("first")
    pause = F.try_subtract(F.col("first"), F.lag("last").over(in_order))
    starts = slots.withColumn("starts", F.coalesce(pause > SESSION_GAP_MS, F.lit(True)).cast("int"))
    numbered = starts.withColumn("session", F.sum("starts").over(in_order))
    return (
        numbered.groupBy("partner_client_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            *(F.sum(c).alias(c) for c in ("selections", "searches", "autocompleted")),
        )
        .drop("session")
    )
