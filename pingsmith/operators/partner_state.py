"""Partner searches seen against the state of the study add-on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingsmith.functions import columns as C

# Experiment events that say whether the add-on is there and switched on.
STATE_EVENTS = ("enabled", "disabled", "addonEnabled", "addonDisabled", "addonInstalled", "addonUninstalled")
MS_PER_HOUR = 3_600_000


def searches_by_last_event(typed: DataFrame, experiment_rows: DataFrame) -> DataFrame:
    """Per day and latest add-on event at or before a search: selections, searches and partner clients.

    The latest event is first looked for among the partner client's entries of the same hour;
    only the hours, reduced to a few counts each, are then put in order to carry events
    forward. So a partner ID with a large share of all searches is spread over its hours.
    """
    searches = typed.where(F.col("partner_client_id").isNotNull()).select(
        "partner_client_id", C.lenient_int(F.col("date")).alias("ms"), C.epoch_millis_day(F.col("date")).alias("day"), "is_search"
    ).where("day IS NOT NULL")
    events = (
        experiment_rows.where(F.col("partner_client_id").isNotNull() & F.col("event").isin(*STATE_EVENTS))
        .select("partner_client_id", F.unix_millis(C.parse_iso_millis(F.col("client_timestamp"))).alias("ms"), "event")
        .where("ms IS NOT NULL")
        .groupBy("partner_client_id", "ms")
        .agg(F.max("event").alias("event"))
    )
    entries = searches.unionByName(events, allowMissingColumns=True).withColumn("hour", F.floor(F.col("ms") / MS_PER_HOUR))
    in_hour = F.last("event", ignorenulls=True).over(Window.partitionBy("partner_client_id", "hour").orderBy("ms"))
    hours = entries.withColumn("in_hour", in_hour).groupBy("partner_client_id", "hour", "in_hour").agg(
        F.max("day").alias("day"),
        F.count("day").alias("selections"),
        F.count_if("is_search").alias("searches"),
        F.max(F.when(F.col("event").isNotNull(), F.struct("ms", "event"))).alias("closing"),
    )
    earlier = Window.partitionBy("partner_client_id").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    last_event = F.coalesce("in_hour", F.max("closing").over(earlier)["event"])
    return hours.withColumn("last_event", last_event).where("selections > 0").groupBy("day", "last_event").agg(
        F.sum("selections").alias("selections"),
        F.sum("searches").alias("searches"),
        F.count_distinct("partner_client_id").alias("partners"),
    )
