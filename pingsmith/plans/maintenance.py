"""Upkeep of the stored tables: merging small files, changing the key, forgetting clients.

Every job works on :class:`~pingsmith.sources.day_tables.DayTable`, so readers are never
disturbed, and each can be stopped anywhere and started again.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingsmith.functions import columns as C
from pingsmith.session import work_root
from pingsmith.sources.day_tables import DayTable
from pingsmith.sources.sinks import by_partition
from pingsmith.sources.tables import require_usable_key

FILE_BYTES = 128 * 1024 * 1024

# ---------------------------------------------------------------- small files


def compact_days(table: DayTable, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of days that have more than one for each ``file_bytes`` begun, or empty ones.

    Returns (day, rows, files, bytes) of every day afterwards. Merged rows take less space than
    they did in many files. Files are therefore planned at twice the size, and a day that still
    has too many for its new size is merged again, into fewer.
    """
    while True:
        listed = table.file_counts()
        sizes = {r["day"]: r for r in table.sizes().collect()}
        allowed = {d: 1 + r["bytes"] // file_bytes for d, r in sizes.items()}
        loose = [d for d, n in listed.items() if d not in sizes or n > min(allowed[d], sizes[d]["files"])]
        if not loose:
            return table.sizes()
        for days in table.steps(loose):
            files = {d: max(1, sizes[d]["bytes"] // (2 * file_bytes)) if d in sizes else 1 for d in days}
            # One task for each planned file: a day's files follow those of the days before it.
            starts = dict(zip(files, accumulate(files.values(), initial=0)))
            plan = F.create_map(*(x for d, n in files.items() for x in (F.lit(d), F.struct(F.lit(starts[d]), F.lit(n)))))[F.col(table.key)]
            place = plan["col1"] + F.pmod(F.monotonically_increasing_id(), plan["col2"])
            table.replace(table.read(days).repartitionById(sum(files.values()), place.cast("int")), days)


# ---------------------------------------------------------------- key change

# How the key file marks the key that was in use before.
PREVIOUS = "# previous: "


def previous_key_lines(key_lines: DataFrame) -> DataFrame:
    """The lines that name a previous key, reduced to that key."""
    marked = key_lines.where(F.startswith("value", F.lit(PREVIOUS)))
    return marked.select("line_no", F.substring("value", len(PREVIOUS) + 1, 2**31 - 1).alias("value"))


def reencrypted(events: DataFrame, present: DataFrame, previous: DataFrame) -> DataFrame:
    """Event rows with their partner session IDs brought from the ``previous`` key under the ``present`` one.

    Values that are no ciphertext stay as they are. The decrypted columns follow from the result.
    """
    # Scalar subqueries: the plan shows neither key.
    new, old = (key.select(F.struct("aes_key", "aes_pad")).scalar() for key in (present, previous))
    rows = events.withColumns({"_new": new, "_old": old})
    moved = C.aes_ecb_reencrypt(F.col("enc_partner_udid"), F.col("_old.aes_key"), F.col("_old.aes_pad"), F.col("_new.aes_key"))
    rows = rows.withColumn("enc_partner_udid", F.coalesce(moved, "enc_partner_udid"))
    rows = rows.withColumn("partner_udid", C.aes_ecb_decrypt_text(F.col("enc_partner_udid"), F.col("_new.aes_key"), F.col("_new.aes_pad")))
    return rows.withColumn("partner_client_id", C.first_token(F.col("partner_udid"))).select(*events.columns)


def rotate_key(table: DayTable, key_lines: DataFrame) -> DataFrame:
    """Bring the event table under the key file's present key and return its rows.

    Both keys are checked first. A finished day is marked with the present key's check value
    (the start of a fixed block's encryption, which does not give the key away), so no day is
    encrypted twice.
    """
    present, previous = require_usable_key(key_lines), require_usable_key(previous_key_lines(key_lines))
    mark = "key " + present.select(F.hex(F.substring("aes_pad", 1, 4))).first()[0]
    for days in table.steps(d for d, day in table.days.items() if day.state != mark):
        table.replace(by_partition(reencrypted(table.read(days), present, previous), table.key), days, mark)
    return table.read()


# ---------------------------------------------------------------- clients that opted out


def opted_out_clients(pings: DataFrame) -> DataFrame:
    """Clients with telemetry off in any ping of the last day on which they reported the setting."""
    enabled = F.col("environment.settings.telemetryEnabled")
    said = pings.where((F.length("clientId") > 0) & enabled.isNotNull())
    last = F.max(F.struct("submissionDate", (~enabled).alias("off")))
    return said.groupBy(F.col("clientId").alias("client_id")).agg(last.alias("last")).where("last.off").select("client_id")


def _forget(name: str, table: DayTable, owner: Column, owners: DataFrame, day: str) -> DataFrame:
    """Rewrite the days that hold rows of ``owners`` without them; returns the counts from before."""
    gone = owners.toDF("_owner").withColumn("_gone", F.lit(True))
    marked = table.read().withColumn("_owner", owner).join(gone, "_owner", "left")
    counts = marked.groupBy(F.col(table.key).alias("part"), F.col(day).alias("day")).agg(
        F.count("_gone").alias("removed"), F.count_if(F.col("_gone").isNull()).alias("kept")
    ).checkpoint()
    touched = [r["part"] for r in counts.where("removed > 0").select("part").distinct().collect()]
    for days in table.steps(touched):
        kept = table.read(days).withColumn("_owner", owner).join(gone, "_owner", "left_anti").drop("_owner")
        table.replace(by_partition(kept, table.key), days)
    return counts.select(F.lit(name).alias("table_name"), "day", "removed", "kept")


def purge_opted_out(pings: DataFrame, enrolments: DayTable, events: DayTable, search_log: DayTable) -> DataFrame:
    """Take clients that turned telemetry off out of the daily tables and of the partner's search log.

    Returns the rows removed and kept per table and day. The event table links clients to
    partner IDs and is therefore changed last: a run that was stopped earlier finds the same IDs
    again. The old files of the tables (``superseded``) still hold the rows until they are deleted.
    """
    work_root(pings.sparkSession)
    clients = opted_out_clients(pings).checkpoint()
    linked = events.read().where(F.length("partner_client_id") > 0).join(clients, "client_id", "left_semi")
    partners = linked.select("partner_client_id").distinct().checkpoint()
    reports = [
        _forget("search_log", search_log, C.first_token(F.col("udid")), partners, "day"),
        _forget("stored_enrolments", enrolments, F.col("client_id"), clients, enrolments.key),
        _forget("stored_events", events, F.col("client_id"), clients, events.key),
    ]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
