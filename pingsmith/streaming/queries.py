"""The streaming jobs as functions of (spark, base_dir).

Each runs its stream over the landed table with an available-now trigger (every
row present at start, then stop), keeping checkpoints and output under a fresh
folder of the shared work root, and returns what the sink stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pingsmith.operators import extracts as X
from pingsmith.session import fresh_dir
from pingsmith.sources.pings import FLAT_PING_SCHEMA, PING_SCHEMA, flatten_pings
from pingsmith.sources.study import StudyData
from pingsmith.streaming import jobs as J
from pingsmith.streaming.profile_table import ProfileTable


def _with_day(columns: list[str], schema: T.StructType, day: str) -> T.StructType:
    fields = {f.name: f for f in schema.fields}
    return T.StructType([fields[c] for c in columns] + [T.StructField(day, T.StringType())])


def _spec_schema(spec_fields) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dtype) for f in spec_fields])


ENROLMENT_OUT = _with_day(X.ENROLMENT_COLUMNS, _spec_schema(X.enrolment_spec().fields), "submission")
EXPERIMENT_OUT = _with_day(
    X.EXPERIMENT_COLUMNS,
    T.StructType(_spec_schema(X.experiment_event_spec().fields).fields + [T.StructField("partner_client_id", T.StringType())]),
    "submission",
)
CONTAINER_OUT = _with_day(X.CONTAINER_COLUMNS, _spec_schema(X.container_event_spec().fields), "submission_date")


def enrolments_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    d = StudyData(spark, base_dir)
    root = fresh_dir(spark, "enrolments-stream")
    J.run_until_caught_up(J.enrolments_stream(spark, d.path("pings"), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(ENROLMENT_OUT).parquet(f"{root}/out")


def experiment_events_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refuses to start unless the key file's first line is a usable AES key."""
    d = StudyData(spark, base_dir)
    root = fresh_dir(spark, "events-stream")
    J.run_until_caught_up(J.experiment_events_stream(spark, d.path("pings"), d.key, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(EXPERIMENT_OUT).parquet(f"{root}/out")


def container_events_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    d = StudyData(spark, base_dir)
    root = fresh_dir(spark, "containers-stream")
    J.run_until_caught_up(J.container_events_stream(spark, d.path("pings"), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(CONTAINER_OUT).parquet(f"{root}/out")


def event_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    d = StudyData(spark, base_dir)
    root = fresh_dir(spark, "event-counts-stream")
    J.run_until_caught_up(J.event_client_counts_stream(spark, d.path("pings"), f"{root}/state", f"{root}/checkpoint"))
    return J.event_counts_from_state(spark.read.parquet(f"{root}/state"))


def usage_hours_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    d = StudyData(spark, base_dir)
    root = fresh_dir(spark, "usage-hours-stream")
    J.run_until_caught_up(J.usage_client_totals_stream(spark, d.path("main_summary"), f"{root}/state", f"{root}/checkpoint"))
    return J.usage_hours_from_state(spark.read.parquet(f"{root}/state"))


def ping_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    d = StudyData(spark, base_dir)
    root = fresh_dir(spark, "dedup-stream")
    J.run_until_caught_up(J.ping_dedup_stream(spark, d.path("pings"), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(FLAT_PING_SCHEMA).parquet(f"{root}/out")


def ping_lines_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    d = StudyData(spark, base_dir)
    root = fresh_dir(spark, "lines-stream")
    J.run_all_until_caught_up(
        J.ping_lines_stream(spark, d.path("ping_lines"), f"{root}/pings", f"{root}/quarantine", f"{root}/checkpoint")
    )
    return flatten_pings(spark.read.schema(PING_SCHEMA).parquet(f"{root}/pings"))


def profile_daily_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    d = StudyData(spark, base_dir)
    root = fresh_dir(spark, "profile-stream")
    queries = J.profile_state_streams(
        spark, d.path("pings"), d.path("main_summary"), d.key, f"{root}/state", f"{root}/checkpoint", d.since
    )
    J.run_all_until_caught_up(queries)
    table = ProfileTable(spark, f"{root}/state", d.lookback_days)
    table.refresh()
    return table.read()


def event_counts_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    d = StudyData(spark, base_dir)
    root = fresh_dir(spark, "hourly-stream")
    J.run_until_caught_up(J.event_counts_watermarked_stream(spark, d.path("pings"), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")
