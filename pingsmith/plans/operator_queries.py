"""Single building blocks of the jobs, each shown over the whole input tables.

Every function takes (spark, base_dir) like the jobs in :mod:`pingsmith.plans.queries`
and exercises one source, sink, projection, filter, join, aggregate or column
function on its own, so each can be run and checked in isolation. Writers write
under a fresh folder of the shared work root and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingsmith.functions import columns as C
from pingsmith.functions.spec import Field, TableSpec, project
from pingsmith.operators import extracts as X
from pingsmith.operators import rollup as R
from pingsmith.operators.quality import FLAG_COLUMNS, INT_COLUMNS
from pingsmith.plans import daily as D
from pingsmith.session import fresh_dir
from pingsmith.sources.pings import flatten_pings
from pingsmith.sources.sinks import day_path, table_path, write_csv_text, write_day, write_snapshot
from pingsmith.sources.study import StudyData
from pingsmith.sources.tables import read_search_log, with_key

STUDY_DOC_TYPES = (X.ENROLMENT_DOC_TYPE, X.EVENT_DOC_TYPE)


def _data(spark: SparkSession, base_dir: str) -> StudyData:
    return StudyData(spark, base_dir)


# ------------------------------------------------------------------ sources and sinks


def scan_pings_pruned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study pings of the application, read with the scan dimensions as filters (pruned or pushed down)."""
    d = _data(spark, base_dir)
    return flatten_pings(d.pings(STUDY_DOC_TYPES, None, d.application))


def scan_csv_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """The partner log written out as CSV with a header, then read back by column name as text."""
    d = _data(spark, base_dir)
    path = fresh_dir(spark, "search-csv")
    write_csv_text(d.search_log, path)
    return read_search_log(spark, path, fmt="csv")


def scan_parquet_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolment rows stored partitioned by day and read back with the day as a text column."""
    d = _data(spark, base_dir)
    path = fresh_dir(spark, "enrolments-by-day")
    rows = X.enrolments(d.pings(X.ENROLMENT_DOC_TYPE, None, d.application), d.addon_id, day_column="submission")
    rows.write.partitionBy("submission").parquet(path)
    schema = rows.schema
    return spark.read.schema(schema).parquet(path)


def side_input_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every experiment ping with the key available as a column: only its byte length is shown."""
    d = _data(spark, base_dir)
    pings = with_key(d.pings(X.EVENT_DOC_TYPE, None, d.application), d.key)
    return pings.select("documentId", "submissionDate", F.octet_length("aes_key").cast("bigint").alias("key_bytes"))


def sink_day_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the latest day's enrolments twice to the same day partition and read the day back."""
    d = _data(spark, base_dir)
    day = D.latest_submission_day(d)
    root = fresh_dir(spark, "day-sink")
    for _ in range(2):
        write_day(D.enrolments_for_day(d, day), root, D.ENROLMENT_TABLE, day)
    return spark.read.parquet(day_path(root, D.ENROLMENT_TABLE, day))


def sink_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the typed search table twice and read the snapshot back."""
    d = _data(spark, base_dir)
    path = table_path(fresh_dir(spark, "snapshot"), D.SEARCH_TABLE)
    for _ in range(2):
        write_snapshot(d.search_typed, path)
    return spark.read.parquet(path)


def sink_file_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files written per table for the latest day: one for enrolments, 80 for experiment events."""
    d = _data(spark, base_dir)
    day = D.latest_submission_day(d)
    root = fresh_dir(spark, "file-count")
    write_day(D.enrolments_for_day(d, day), root, D.ENROLMENT_TABLE, day, files=D.ENROLMENT_FILES)
    write_day(D.experiment_events_for_day(d, day), root, D.EVENT_TABLE, day, files=D.EVENT_FILES)
    parts = []
    for name in (D.ENROLMENT_TABLE, D.EVENT_TABLE):
        files = spark.read.parquet(day_path(root, name, day)).select(F.input_file_name().alias("f"))
        parts.append(files.agg(F.count_distinct("f").alias("files"), F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "files", "rows"
        ))
    return parts[0].unionByName(parts[1])


def sql_over_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cohort's first experiment day computed in SQL over named views of the two study tables."""
    d = _data(spark, base_dir)
    d.enrolment_rows().createOrReplaceTempView("enrolment_rows")
    d.experiment_rows(decrypt=False).createOrReplaceTempView("experiment_rows")
    return spark.sql(FIRST_SEEN_SQL)


# The cohort's first experiment day, in Spark SQL over the two study tables.
FIRST_SEEN_SQL = """
SELECT x.client_id, min(x.date) AS first_day
FROM experiment_rows x
LEFT SEMI JOIN (SELECT DISTINCT client_id FROM enrolment_rows WHERE client_id IS NOT NULL) e
  ON x.client_id = e.client_id
WHERE x.client_id IS NOT NULL
GROUP BY x.client_id
"""


# ------------------------------------------------------------------ projections and filters


def filter_raw_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Experiment pings kept by a predicate on a source path (the study name equals the add-on ID)."""
    d = _data(spark, base_dir)
    pings = d.pings(X.EVENT_DOC_TYPE, None, d.application)
    return flatten_pings(pings.where(F.col("payload.test") == F.lit(d.addon_id)))


def select_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight usage columns the profile reads, from partitions after the start day."""
    return _data(spark, base_dir).usage_since.select(
        "client_id",
        "submission_date",
        "normalized_channel",
        "os",
        "is_default_browser",
        "subsession_length",
        "default_search_engine",
        "search_counts",
    )


def custom_column_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller-defined spec over the partner log: transforms are plain Column functions."""
    log = _data(spark, base_dir).search_log
    spec = TableSpec(
        fields=[
            Field("partner_client_id", "udid", transform=C.first_token),
            Field("entry_point", "entry_point", transform=lambda c: F.lower(F.trim(c))),
            Field("selection_type", "selection_type"),
            Field("query_length", "selection_query_length", transform=C.lenient_int, dtype=T.LongType()),
            Field("missing_column", "no_such_column"),
        ],
        where=lambda p: p("selection_type").isNotNull(),
    )
    return project(log, spec)


# ------------------------------------------------------------------ aggregates


def agg_session_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).usage_side.select("client_id", "submission_date", "session_hours")


def agg_mode_with_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).usage_side.select("client_id", "submission_date", "is_default_browser")


def agg_map_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).usage_side.select("client_id", "submission_date", "search_counts")


def agg_representative_row(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).usage_side.select("client_id", "submission_date", "channel", "os", "search_default")


def agg_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _data(spark, base_dir).event_side().select("client_id", "day", *[n for n, _ in R.EVENT_COUNTS])


# ------------------------------------------------------------------ column functions


def decrypt_id_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every experiment ping's partner session ID with its decryption."""
    d = _data(spark, base_dir)
    pings = with_key(d.pings(X.EVENT_DOC_TYPE, None, d.application), d.key)
    s = F.col("payload.payload.partnerSession")
    return pings.select(
        "documentId",
        s.alias("enc_partner_udid"),
        C.aes_ecb_decrypt_text(s, F.col("aes_key"), F.col("aes_pad")).alias("partner_udid"),
    )


def first_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner client IDs: the text before the first pipe of every partner log ID."""
    log = _data(spark, base_dir).search_log
    return log.select("udid", C.first_token(F.col("udid")).alias("partner_client_id"))


def map_has_key(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    addons = F.col("environment.addons.activeAddons")
    return d.pings().select("documentId", C.map_has_key(addons, d.addon_id).alias("has_addon"))


def map_entry_field(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    addons = F.col("environment.addons.activeAddons")
    return d.pings().select("documentId", C.map_entry_field(addons, d.addon_id, "version").alias("addon_version"))


def array_first_field(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    events = F.col("payload.events")
    return d.pings(X.ENROLMENT_DOC_TYPE).select(
        "documentId",
        C.array_first_field(events, "event").alias("event"),
        C.array_first_field(events, "object").alias("event_object"),
    )


def lenient_int(spark: SparkSession, base_dir: str) -> DataFrame:
    log = _data(spark, base_dir).search_log
    return log.select(*[C.lenient_int(F.col(c)).alias(c) for c in INT_COLUMNS])


def truthy_bool(spark: SparkSession, base_dir: str) -> DataFrame:
    log = _data(spark, base_dir).search_log
    return log.select(*FLAG_COLUMNS, *[C.truthy(F.col(c)).alias(f"{c}_present") for c in FLAG_COLUMNS])


def category_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    log = _data(spark, base_dir).search_log
    t = F.col("selection_type")
    return log.select(
        "selection_type",
        C.in_set(t, X.SEARCH_SELECTIONS).alias("is_search"),
        C.equals(t, X.AUTOCOMPLETE_SELECTION).alias("autocompleted"),
        C.equals(t, X.SEARCH_PAGE_SELECTION).alias("navigated_to_search_page"),
    )


def day_arithmetic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage days parsed, the previous day, and days between the reported and partition day."""
    usage = _data(spark, base_dir).usage
    reported, partition = F.col("submission_date"), F.col("submission_date_s3")
    return usage.select(
        "submission_date",
        "submission_date_s3",
        C.parse_day(reported).alias("reported_date"),
        C.day_offset(partition, -1).alias("previous_day"),
        F.datediff(C.parse_day(partition), C.parse_day(reported)).alias("days_late"),
    )


def entries_to_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usage row's search counts as an (engine, source) -> count map, the last duplicate winning."""
    usage = _data(spark, base_dir).usage
    entries = C.search_entries(F.col("search_counts"))
    as_map = F.map_from_entries(
        F.transform(entries, lambda e: F.struct(
            F.struct(e.getField("engine").alias("engine"), e.getField("source").alias("source")).alias("key"),
            e.getField("count").alias("value"),
        ))
    ).cast(C.SEARCH_MAP)
    return usage.select("document_id", "client_id", "submission_date_s3", as_map.alias("search_counts"))


