"""Sets of add-ons that often run together, found one size at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingsmith.functions import columns as C
from pingsmith.session import work_root

UNINSTALLED = "addonUninstalled"


def _owners(running: DataFrame, uninstalled: DataFrame) -> DataFrame:
    """(owner, rest, clients, uninstalled): who runs the add-ons in ``rest`` together.

    Most clients report one set only. Those with the same set are one owner that counts for all
    of them; a client with several sets is an owner of its own, so that a combination found in
    two of its sets still counts it once.
    """
    per_client = running.groupBy("client_id").agg(F.min("rest").alias("least"), F.max("rest").alias("greatest"))
    marked = per_client.join(uninstalled, "client_id", "left").withColumn("gone", F.coalesce("gone", F.lit(0)))
    single = marked.where("least = greatest").groupBy(F.col("least").alias("rest")).agg(
        F.count(F.lit(1)).alias("clients"), F.sum("gone").alias("uninstalled")
    )
    several = running.join(marked.where("least != greatest"), "client_id").select(
        F.struct("client_id", F.lit(None).cast("array<string>").alias("all")).alias("owner"),
        "rest", F.lit(1).cast("bigint").alias("clients"), F.col("gone").cast("bigint").alias("uninstalled"),
    )
    shared = F.struct(F.lit(None).cast("string").alias("client_id"), F.col("rest").alias("all"))
    return single.select(shared.alias("owner"), "rest", "clients", "uninstalled").unionByName(several)


def addon_combinations(pings: DataFrame, experiment_rows: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Sets of two or more add-ons that one ping of at least ``min_share`` of all clients lists together.

    A set can only be common if each of its parts is. Pings are therefore reduced to the
    common add-ons, and common sets grow by one add-on (in binary order) per pass, until none
    is left; each pass counts only sets whose beginning was common. The list of common add-ons
    is a plan value: it has at most (mean add-ons of a client) / ``min_share`` entries.
    """
    work_root(pings.sparkSession)
    addons = F.col("environment.addons.activeAddons")
    usable = pings.where((F.length("clientId") > 0) & addons.isNotNull())
    sets = usable.select(F.col("clientId").alias("client_id"), F.sort_array(F.map_keys(addons)).alias("listed")).distinct().checkpoint()
    total = sets.select("client_id").distinct().count()

    def common(clients: Column) -> Column:
        return C.ratio(clients, F.lit(total)) >= min_share

    single = sets.select("client_id", F.explode("listed").alias("addon")).distinct().groupBy("addon").count()
    kept = single.where(common(F.col("count"))).agg(F.collect_list("addon")).scalar()
    running = sets.select("client_id", F.array_intersect("listed", kept).alias("rest")).where(F.size("rest") > 1).distinct()
    uninstalled = experiment_rows.where(F.col("event") == UNINSTALLED).select("client_id", F.lit(1).alias("gone")).distinct()
    held = _owners(running, uninstalled).withColumn("addons", F.array().cast("array<string>"))

    found = None
    while True:
        grown = held.select("owner", "clients", "uninstalled", "addons", "rest", F.posexplode("rest").alias("at", "addon"))
        grown = grown.select(
            "owner", "clients", "uninstalled",
            F.concat("addons", F.array("addon")).alias("addons"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        ).distinct().checkpoint()
        once = grown.groupBy("addons", "owner").agg(F.max("clients").alias("clients"), F.max("uninstalled").alias("uninstalled"))
        counts = once.groupBy("addons").agg(F.sum("clients").alias("clients"), F.sum("uninstalled").alias("uninstalled"))
        # Single add-ons were checked before; here they lack the clients that run nothing beside them.
        counts = counts.where((F.size("addons") == 1) | common(F.col("clients"))).checkpoint()
        found = counts if found is None else found.unionByName(counts)
        if counts.isEmpty():
            break
        held = grown.where(F.size("rest") > 0).join(counts.select("addons"), "addons", "left_semi")
    return found.where(F.size("addons") > 1).select(
        "addons", "clients", C.ratio(F.col("clients"), F.lit(total)).alias("share"), "uninstalled"
    )
