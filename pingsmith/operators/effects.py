"""What the study add-on does to its clients: usage around enrolment and version changes, and how long it is kept.

Usage enters every report as one row per client and day, so neither a client with very many
rows nor a day that counts for several weeks multiplies the raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingsmith.functions import columns as C
from pingsmith.operators.history import version_changes

WEEK = 7
MAX_SECONDS = 86_400
UNINSTALLED = "addonUninstalled"


def client_days(usage: DataFrame, *measures: Column) -> DataFrame:
    """(client_id, day, measures...) with the sums of ``measures`` over a client's usable rows of a day.

    A row is usable if its partition day is a valid date and its length is NULL or from 0
    to a day's seconds.
    """
    seconds = F.coalesce(F.col("subsession_length"), F.lit(0))
    rows = usage.where(F.col("client_id").isNotNull() & seconds.between(0, MAX_SECONDS))
    rows = rows.withColumn("day", C.parse_day(F.col("submission_date_s3"))).where(F.col("day").isNotNull())
    return rows.groupBy("client_id", "day").agg(*measures)


def _seconds() -> Column:
    return C.exact_sum(F.coalesce(F.col("subsession_length"), F.lit(0))).alias("seconds")


def _searches() -> Column:
    """All of a day's searches, the last of a row's entries for one engine and source counting."""
    zero = F.lit(0).cast("decimal(38,0)")
    in_row = F.aggregate(C.search_entries(F.col("search_counts")), zero, lambda n, e: (n + e["count"]).cast("decimal(38,0)"))
    return F.sum(in_row).alias("searches")


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(F.lit(0).cast("decimal(38,0)")))


# ---------------------------------------------------------------- effect of enrolling


def _near_first_days(days: DataFrame, cohort: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Client-days, each with every first day (``first``) whose week before or week from it on holds the
    day, and the cohort's own first days. Cohort clients (``enrolled``) stand only beside their own."""
    first = cohort.select("client_id", C.parse_day(F.col("first_day")).alias("own"), F.lit(True).alias("enrolled"))
    known = days.repartition("client_id").join(first, "client_id", "left")
    near = F.sequence(F.date_sub("day", WEEK - 1), F.date_add("day", WEEK))
    anchors = F.when(F.col("enrolled"), F.filter(near, lambda d: d == F.col("own"))).otherwise(near)
    return known.withColumn("enrolled", F.coalesce("enrolled", F.lit(False))).withColumn("first", F.explode(anchors)), first


def addon_effect_by_cohort(cohort: DataFrame, usage: DataFrame) -> DataFrame:
    """Per first day and measure: how cohort clients changed around it, against all other clients.

    A client's change is its hours or searches in the week from the first day on, less those of
    the week before; it takes part if it has usage in both weeks. Others take part for every
    first day. Each client-day is given to the (at most 14) first days whose weeks hold it,
    after the client's days were brought together, so the copies are summed where they arise
    and only one row per client and first day is left of them; usage never meets a list of
    first days in a join.
    """
    weeks, first = _near_first_days(client_days(usage, _seconds(), _searches()), cohort)
    after = F.col("day") >= F.col("first")
    change = lambda c: (_sum_if(after, F.col(c)) - _sum_if(~after, F.col(c))).alias(c)
    clients = (
        weeks.groupBy("client_id", "enrolled", "first")
        .agg(change("seconds"), change("searches"), F.bool_or(after).alias("has_after"), F.bool_or(~after).alias("has_before"))
        .where("has_after AND has_before")
    )
    totals = clients.groupBy("first").agg(
        *(
            f(F.when(F.col("enrolled") == flag, F.col(c))).alias(f"{group}_{c}")
            for group, flag in (("cohort", True), ("other", False))
            for f, c in ((F.count, "first"), (F.sum, "seconds"), (F.sum, "searches"))
        )
    )
    first_days = first.where("own IS NOT NULL").select(F.col("own").alias("first")).distinct()
    measures = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.lit(c).alias("of"), F.lit(u).alias("unit")) for m, c, u in (("hours", "seconds", 3600.0), ("searches", "searches", 1.0)))))
    rows = first_days.join(totals, "first", "left").select("*", measures.alias("m"))

    def mean(group: str) -> Column:
        total = F.when(F.col("m.of") == "seconds", F.col(f"{group}_seconds")).otherwise(F.col(f"{group}_searches"))
        return C.ratio(total, F.col(f"{group}_first")) / F.col("m.unit")

    clients_in = lambda group: F.coalesce(F.col(f"{group}_first"), F.lit(0)).cast("bigint")
    return rows.select(
        C.format_day(F.col("first")).alias("first_day"),
        F.col("m.measure").alias("measure"),
        clients_in("cohort").alias("cohort_clients"),
        clients_in("other").alias("other_clients"),
        mean("cohort").alias("cohort_change"),
        mean("other").alias("other_change"),
        (mean("cohort") - mean("other")).alias("effect"),
    )


def matched_controls(cohort: DataFrame, usage: DataFrame) -> DataFrame:
    """Each cohort client beside the client outside the cohort that was most like it before its first day.

    Alike means the same channel and system and the closest usage in the week before; ties go to
    the smallest ID. Clients with equal usage are reduced to the one that can be chosen, so what
    is put in order for a first day and kind of client is one row per number of seconds, however
    many clients there are.
    """
    kind = F.max(F.struct("normalized_channel", "os")).alias("kind")
    weeks, _ = _near_first_days(client_days(usage, _seconds(), kind), cohort)
    before = F.col("day") < F.col("first")
    clients = weeks.groupBy("client_id", "enrolled", "first").agg(
        F.max(F.when(before, F.col("kind"))).alias("kind"),
        _sum_if(before, F.col("seconds")).alias("before"),
        _sum_if(~before, F.col("seconds")).alias("after"),
    ).where("kind IS NOT NULL")
    level = ["first", "kind", "before"]
    choice = F.min(F.struct("client_id", "after", "before")).alias("control")
    controls = clients.where("NOT enrolled").groupBy(*level).agg(choice)
    enrolled = clients.where("enrolled")
    levels = enrolled.select(*level).distinct().withColumn("wanted", F.lit(True)).unionByName(controls, allowMissingColumns=True)

    def nearest(order: Column) -> Column:
        """The closest control on one side, equal usage included, with its distance in front."""
        found = F.last("control", ignorenulls=True).over(Window.partitionBy("first", "kind").orderBy(order))
        return F.when(found.isNotNull(), F.struct(F.abs(found["before"] - F.col("before")).alias("distance"), found.alias("client")))

    # Both sides are computed before either is compared or the controls' own rows are dropped.
    sides = levels.withColumns({"below": nearest(F.col("before").asc()), "above": nearest(F.col("before").desc())})
    matches = sides.where("wanted").select(*level, F.least("below", "above")["client"].alias("control"))
    return enrolled.join(matches, level, "left").select(
        "client_id",
        C.format_day(F.col("first")).alias("first_day"),
        F.col("control.client_id").alias("control_id"),
        C.as_bigint(F.col("before")).alias("seconds_before"),
        C.as_bigint(F.col("after")).alias("seconds_after"),
        C.as_bigint(F.col("control.before")).alias("control_seconds_before"),
        C.as_bigint(F.col("control.after")).alias("control_seconds_after"),
    )


# ---------------------------------------------------------------- effect of a version change


def _week(day: Column) -> Column:
    """The number of the calendar week-long bucket that a date falls into."""
    return F.floor(F.unix_date(day) / WEEK)


def version_change_usage(enrolment_rows: DataFrame, usage: DataFrame) -> DataFrame:
    """Per pair of versions: how many changes, and the mean hours in the week before and the week from the change on.

    A change reaches over at most three week buckets and meets its client's days by bucket, so
    the join is an equality join whose result is at most three weeks long for each change; a
    day counts for every change whose weeks hold it.
    """
    dated = enrolment_rows.where(C.parse_day(F.col("day")).isNotNull())
    changes = version_changes(dated).withColumn("changed", C.parse_day(F.col("day"))).drop("day")
    buckets = F.sequence(_week(F.date_sub("changed", WEEK)), _week(F.date_add("changed", WEEK - 1)))
    days = client_days(usage.join(changes.select("client_id").distinct(), "client_id", "left_semi"), _seconds())
    met = changes.withColumn("week", F.explode(buckets)).join(days.withColumn("week", _week(F.col("day"))), ["client_id", "week"])
    offset = F.datediff("day", "changed")
    pair = ["from_version", "to_version"]
    seconds = met.groupBy(*pair).agg(
        _sum_if(offset.between(-WEEK, -1), F.col("seconds")).alias("before"),
        _sum_if(offset.between(0, WEEK - 1), F.col("seconds")).alias("after"),
    )
    counts = changes.groupBy(*pair).agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("client_id").alias("clients"))
    hours = lambda c: (F.coalesce(C.hours_from_seconds(F.col(c)), F.lit(0.0)) / F.col("changes")).alias(f"hours_{c}")
    return counts.join(seconds, pair, "left").select(*pair, "changes", "clients", hours("before"), hours("after"))


# ---------------------------------------------------------------- how long the add-on is kept


def addon_survival_curve(enrolment_rows: DataFrame, experiment_rows: DataFrame, usage: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of cohort clients that still have the add-on after each number of days.

    A client that uninstalled ends there; any other is counted until it was last heard from. The
    running counts go over one row per number of days that occurs.
    """
    day = C.parse_day(F.col("day"))
    enrolled = enrolment_rows.where(F.col("client_id").isNotNull()).select("client_id").distinct()
    clients = (
        experiment_rows.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            C.parse_day(F.min("date")).alias("first"),
            F.min(F.when(F.col("event") == UNINSTALLED, day)).alias("uninstalled"),
            F.max(day).alias("last_event"),
        )
        .where("first IS NOT NULL")
        .join(enrolled, "client_id", "left_semi")
    )
    last_usage = usage.groupBy("client_id").agg(F.max(C.parse_day(F.col("submission_date_s3"))).alias("last_usage"))
    end = F.coalesce("uninstalled", F.greatest("last_event", "last_usage"))
    ended = clients.join(last_usage, "client_id", "left").withColumn("end", end).where("end IS NOT NULL")
    kept_days = F.greatest(F.datediff("end", "first"), F.lit(0)).cast("bigint")
    counts = ended.select(kept_days.alias("days"), F.col("uninstalled").isNotNull().alias("gone")).groupBy("days").agg(
        F.count_if("gone").alias("uninstalled"), F.count_if(~F.col("gone")).alias("lost")
    )
    later = Window.orderBy(F.col("days").desc())
    at_risk = F.sum(F.col("uninstalled") + F.col("lost")).over(later).cast("bigint")
    kept = 1 - F.col("uninstalled") / F.col("at_risk")
    return counts.withColumn("at_risk", at_risk).select(
        "days", "at_risk", "uninstalled", "lost", F.product(kept).over(Window.orderBy("days")).alias("survival")
    )
