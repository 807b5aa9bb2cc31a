"""Structured Streaming versions of the extracts and live counters.

Sources are Parquet file streams over a landing folder (or a single landed file).
Every query keeps its progress in a checkpoint folder, so a restart after a stop
continues from the last committed batch:

* projections (enrolments, experiment events, container events, JSON lines,
  de-duplication) append to a Parquet file sink, whose commit log makes each batch
  land exactly once;
* counters keep exact per-key partial aggregates in Spark's state store and write
  only the days a batch changed (``foreachBatch``, which is idempotent when a batch
  is replayed); the final report is one small batch aggregation over that table;
* the profile's inputs are written as mergeable partial aggregates per batch, from
  which :mod:`pingsmith.streaming.profile_table` keeps the profile current.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pingsmith.functions import columns as C
from pingsmith.operators import extracts as X
from pingsmith.operators import rollup as R
from pingsmith.sources.json_lines import accepted_pings, parse_ping_lines, rejected_lines
from pingsmith.sources.pings import PARTITION_COLUMNS, PING_SCHEMA, flatten_pings
from pingsmith.sources.sinks import by_partition, swap_in
from pingsmith.sources.tables import USAGE_SCHEMA

LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def stream_source_path(path: str) -> str:
    """A path a file stream source accepts: folders as they are, a single file as an exact glob.

    File stream sources treat a plain path as the folder to watch; turning the last
    character of a file name into a one-character class makes a glob that matches
    exactly that file.
    """
    path = path.rstrip("/")
    if re.search(r"\.(parquet|json|csv|txt)$", path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(path))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything present at its start."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def run_all_until_caught_up(queries) -> None:
    """Wait for several concurrently running available-now queries."""
    for q in queries:
        run_until_caught_up(q)


def append_to_files(
    df: DataFrame, out_path: str, checkpoint: str, partition_by: tuple[str, ...] = (), available_now: bool = True
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_path)


# The partition folder of a stored counter's day; the day itself stays in the files, as the text it is.
STORED_DAY = "stored_day"


def store_changed_days(
    df: DataFrame, keys: list[str], out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``df``, a streaming aggregation by ``keys`` (``day`` is one of them), in the state store and its result in ``out_path``.

    Each batch yields the new totals of the keys it changed. They replace the stored ones, and
    only the partitions of their days are written again. A replayed batch writes the same totals.
    """

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.limit(0).write.mode("ignore").parquet(out_path)  # a table without rows can be read as well
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [r["day"] for r in batch.select("day").distinct().collect()]
            if days:
                _replace_totals(batch, keys, days, out_path)
        finally:
            batch.unpersist()

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _replace_totals(changed: DataFrame, keys: list[str], days: list[str | None], path: str) -> None:
    """Let the rows of ``changed`` stand for their keys in the stored days ``days``."""
    schema = T.StructType([*changed.schema.fields, T.StructField(STORED_DAY, T.StringType())])
    day = F.col(STORED_DAY)
    stored = changed.sparkSession.read.schema(schema).parquet(path).where(day.isin([d for d in days if d]) | day.isNull())
    both = stored.drop(STORED_DAY).withColumn("_new", F.lit(False)).unionByName(changed.withColumn("_new", F.lit(True)))
    totals = F.struct(*(c for c in changed.columns if c not in keys))
    latest = both.groupBy(*keys).agg(F.max_by(totals, "_new").alias("_totals")).select(*keys, "_totals.*")
    swap_in(by_partition(latest.withColumn(STORED_DAY, F.col("day")), STORED_DAY), path, STORED_DAY)


# ------------------------------------------------------------------ projections


def study_pings_stream(spark: SparkSession, pings_path: str, doc_type: str, application: str, max_files=None) -> DataFrame:
    pings = read_stream(spark, pings_path, PING_SCHEMA, max_files)
    return pings.where((F.col("docType") == F.lit(doc_type)) & (F.col("appName") == F.lit(application)))


def enrolments_stream(
    spark: SparkSession, pings_path: str, out_path: str, checkpoint: str,
    addon_id: str = X.ADDON_ID, application: str = X.APPLICATION, max_files=None,
) -> StreamingQuery:
    rows = X.enrolments(study_pings_stream(spark, pings_path, X.ENROLMENT_DOC_TYPE, application, max_files), addon_id, day_column="submission")
    return append_to_files(rows, out_path, checkpoint, ("submission",))


def experiment_events_stream(
    spark: SparkSession, pings_path: str, key: DataFrame, out_path: str, checkpoint: str,
    addon_id: str = X.ADDON_ID, application: str = X.APPLICATION, max_files=None,
) -> StreamingQuery:
    """Experiment events with decrypted partner IDs; ``key`` is the checked one-row key, read at start."""
    pings = study_pings_stream(spark, pings_path, X.EVENT_DOC_TYPE, application, max_files)
    rows = X.experiment_events(pings, key, addon_id, day_column="submission")
    return append_to_files(rows, out_path, checkpoint, ("submission",))


def container_events_stream(
    spark: SparkSession, pings_path: str, out_path: str, checkpoint: str,
    application: str = X.APPLICATION, max_files=None,
) -> StreamingQuery:
    pings = study_pings_stream(spark, pings_path, X.EVENT_DOC_TYPE, application, max_files)
    rows = X.container_events(pings, day_column="submission_date")
    return append_to_files(rows, out_path, checkpoint, ("submission_date",))


def ping_dedup_stream(spark: SparkSession, pings_path: str, out_path: str, checkpoint: str, max_files=None) -> StreamingQuery:
    """Emit each document ID once, however far apart its copies arrive (IDs kept in checkpointed state)."""
    pings = read_stream(spark, pings_path, PING_SCHEMA, max_files)
    return append_to_files(flatten_pings(pings.dropDuplicates(["documentId"])), out_path, checkpoint)


def ping_lines_stream(
    spark: SparkSession, lines_path: str, store_path: str, quarantine_path: str, checkpoint: str, max_files=None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse landed JSON lines as they arrive: accepted pings to the store, rejected lines to the quarantine.

    Two file-sink queries over the same source, each with its own checkpoint, so each
    line is written exactly once to exactly one of them.
    """
    lines = read_stream(spark, lines_path, LINES_SCHEMA, max_files)
    parsed = parse_ping_lines(lines, "value")
    accepted = append_to_files(accepted_pings(parsed), store_path, f"{checkpoint}/accepted", PARTITION_COLUMNS)
    rejected = append_to_files(rejected_lines(parsed), quarantine_path, f"{checkpoint}/rejected")
    return accepted, rejected


# ------------------------------------------------------------------ counters


def event_client_counts_stream(
    spark: SparkSession, pings_path: str, out_path: str, checkpoint: str,
    addon_id: str = X.ADDON_ID, application: str = X.APPLICATION, max_files=None,
) -> StreamingQuery:
    """Exact per (day, event, client) experiment-event counts, kept in state; late rows still count."""
    pings = study_pings_stream(spark, pings_path, X.EVENT_DOC_TYPE, application, max_files)
    rows = X.experiment_events_plain(pings, addon_id, day_column="day")
    keys = ["day", "event", "client_id"]
    return store_changed_days(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), keys, out_path, checkpoint)


def event_counts_from_state(state: DataFrame) -> DataFrame:
    return state.groupBy("day", "event").agg(
        F.sum("n").cast("bigint").alias("events"), F.count("client_id").alias("clients")
    )


def usage_client_totals_stream(
    spark: SparkSession, usage_path: str, out_path: str, checkpoint: str, max_files=None
) -> StreamingQuery:
    usage = read_stream(spark, usage_path, USAGE_SCHEMA, max_files)
    agg = usage.groupBy(F.col("submission_date_s3").alias("day"), "client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        C.exact_sum(F.coalesce(F.col("subsession_length"), F.lit(0))).alias("seconds"),
    )
    return store_changed_days(agg, ["day", "client_id"], out_path, checkpoint)


def usage_hours_from_state(state: DataFrame) -> DataFrame:
    return state.groupBy("day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("client_id").alias("clients"),
        C.hours_from_seconds(F.sum("seconds")).alias("hours"),
    )


def event_counts_watermarked_stream(
    spark: SparkSession, pings_path: str, out_path: str, checkpoint: str,
    lateness: str = "2 hours", addon_id: str = X.ADDON_ID, application: str = X.APPLICATION, max_files=None,
) -> StreamingQuery:
    """Hourly experiment-event counts by client creation time, each hour emitted once the watermark passes it.

    Rows later than the watermark are dropped by design; rows without a valid
    creation time cannot be placed in an hour and are skipped. So are rows whose clock
    is ahead of the (UTC) day they were submitted on, or that have no valid such day:
    one wrong clock would otherwise move the watermark past everybody else's events.
    """
    pings = study_pings_stream(spark, pings_path, X.EVENT_DOC_TYPE, application, max_files)
    rows = X.experiment_events_plain(pings, addon_id, day_column="day")
    possible = C.iso_millis_utc_date(F.col("client_timestamp")) <= C.parse_day(F.col("day"))
    timed = rows.where(possible).withColumn("created", C.parse_iso_millis(F.col("client_timestamp")))
    agg = (
        timed.withWatermark("created", lateness)
        .groupBy(F.window("created", "1 hour"), "event")
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("client_id").alias("clients_estimate"))
        .select(
            F.col("window.start").alias("hour_start"),
            F.col("window.end").alias("hour_end"),
            "event",
            "events",
            "clients_estimate",
        )
    )
    return append_to_files(agg, out_path, checkpoint)


# ------------------------------------------------------------------ profile


def batch_partials(
    df: DataFrame, stream: str, builders: dict, state_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write each micro-batch's partial aggregates to ``{state_root}/{name}/batch={id}``.

    When all of a batch are written, ``{state_root}/finished/stream={stream}/batch={id}`` says so.

    The folder is named by the batch id and overwritten, so a batch replayed after a
    stop replaces its own output and nothing is counted twice. The partials are
    mergeable (sums, minima, maxima), so the current state is their re-aggregation;
    nothing is held in executor memory between batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Several partials read the same micro-batch: read its files once.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, build in builders.items():
                build(batch).write.mode("overwrite").parquet(f"{state_root}/{name}/batch={batch_id}")
            finished = batch.sparkSession.range(1).coalesce(1)
            finished.write.mode("overwrite").parquet(f"{state_root}/finished/stream={stream}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def profile_state_streams(
    spark: SparkSession,
    pings_path: str,
    usage_path: str,
    key: DataFrame,
    state_root: str,
    checkpoint_root: str,
    since: str = R.SINCE,
    addon_id: str = X.ADDON_ID,
    application: str = X.APPLICATION,
    max_files=None,
) -> list[StreamingQuery]:
    """Keep the profile's four mergeable inputs current from the ping and usage streams.

    Per batch: usage partials per client-day, search sums per client-day and engine,
    enrolment and event partials per client-day. None depends on the cohort, so a
    client's first-seen day moving later or earlier only changes how
    :func:`profile_from_state` combines them.
    """
    usage = read_stream(spark, usage_path, USAGE_SCHEMA, max_files).where(
        (F.col("submission_date_s3") > F.lit(since)) & F.col("client_id").isNotNull()
    )
    pings = read_stream(spark, pings_path, PING_SCHEMA, max_files).where(
        F.col("docType").isin(X.ENROLMENT_DOC_TYPE, X.EVENT_DOC_TYPE) & (F.col("appName") == F.lit(application))
    )

    def enrolments(batch: DataFrame) -> DataFrame:
        rows = X.enrolments(batch.where(F.col("docType") == X.ENROLMENT_DOC_TYPE), addon_id, day_column="day")
        return R.enrolment_partials(rows)

    def events(batch: DataFrame) -> DataFrame:
        rows = X.experiment_events(batch.where(F.col("docType") == X.EVENT_DOC_TYPE), key, addon_id, day_column="day")
        return R.event_partials(rows)

    return [
        batch_partials(
            usage,
            "usage",
            {"usage": R.usage_partials, "search": lambda b: R.search_sums(b, R.USAGE_KEYS)},
            state_root,
            f"{checkpoint_root}/usage",
        ),
        batch_partials(pings, "pings", {"enrolments": enrolments, "events": events}, state_root, f"{checkpoint_root}/pings"),
    ]


PARTIALS = ("usage", "search", "enrolments", "events")


def merged_partials(name: str, partials: DataFrame) -> DataFrame:
    """Partial aggregates (one of ``PARTIALS``) merged into one row per key, in the same columns."""
    if name == "usage":
        return partials.groupBy(*R.USAGE_KEYS).agg(
            F.max("attrs").alias("attrs"),
            *[F.sum(c).cast("bigint").alias(c) for c in ("n_true", "n_false", "n_null")],
            F.sum("seconds").alias("seconds"),
        )
    if name == "search":
        return partials.groupBy(*R.USAGE_KEYS, "engine", "source").agg(F.sum("searches").alias("searches"))
    if name == "enrolments":
        return partials.groupBy(*R.EVENT_KEYS).agg(
            F.sum("n_enrol").cast("bigint").alias("n_enrol"), F.max("enrol_attrs").alias("enrol_attrs")
        )
    return partials.groupBy(*R.EVENT_KEYS).agg(
        F.max("partner_client_id").alias("partner_client_id"),
        *[F.sum(event).cast("bigint").alias(event) for event, _ in R.EVENT_COUNTS],
        F.min("first_date").alias("first_date"),
    )


def profile_from_state(
    spark: SparkSession, state_root: str, lookback_days: int = R.LOOKBACK_DAYS,
    dedupe_enrolments: bool = False, compat: bool = False,
) -> DataFrame:
    """The profile assembled anew from the partial aggregates of every batch (same rules as the batch job)."""
    read = {n: merged_partials(n, spark.read.parquet(f"{state_root}/{n}").drop("batch")) for n in PARTIALS}
    return profile_from_partials(read, lookback_days, dedupe_enrolments, compat)


def profile_from_partials(
    merged: dict[str, DataFrame], lookback_days: int = R.LOOKBACK_DAYS,
    dedupe_enrolments: bool = False, compat: bool = False,
) -> DataFrame:
    """The profile of the clients in ``merged``: each of ``PARTIALS`` with one row per key."""
    usage, search, enrol, events = (merged[n] for n in PARTIALS)
    cohort = R.first_seen_from_partials(events, enrol)

    def in_window(df: DataFrame) -> DataFrame:
        kept = df.join(cohort, "client_id").where(R.in_lookback(F.col("first_day"), F.col("submission_date"), lookback_days))
        return kept.drop("first_day")

    usage_side = R.usage_from_partials(in_window(usage), R.positive_totals(in_window(search)))
    event_side = R.event_side_from_partials(events, enrol, dedupe_enrolments, compat)
    return R.profile_daily(usage_side, event_side)
