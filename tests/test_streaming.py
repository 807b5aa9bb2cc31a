"""Streams give the batch results, in any batch size, and restart without loss or duplicates."""


import pytest
from pyspark.sql import functions as F

from pingsmith.plans import queries as Q
from pingsmith.sources.pings import PING_SCHEMA, flatten_pings
from pingsmith.sources.study import StudyData
from pingsmith.sources.tables import USAGE_SCHEMA
from pingsmith.streaming import jobs as J
from tests.compare import diff
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The sf0.01 pings and usage split into several landed files, shuffled across them."""
    root = str(tmp_path_factory.mktemp("landing"))
    base = data_dir("sf0.01")
    spark.read.parquet(f"{base}/pings.parquet").repartition(6).write.parquet(f"{root}/pings")
    spark.read.parquet(f"{base}/main_summary.parquet").repartition(5).write.parquet(f"{root}/usage")
    return root


def test_enrolment_stream_in_small_batches_with_restart(spark, landing, tmp_root):
    out, ckpt = f"{tmp_root}/out", f"{tmp_root}/ckpt"
    # Two files, then stop; the restart continues from the checkpoint.
    q = J.enrolments_stream(spark, f"{landing}/pings", out, ckpt, max_files=2)
    q.awaitTermination()
    J.run_until_caught_up(J.enrolments_stream(spark, f"{landing}/pings", out, ckpt, max_files=2))
    J.run_until_caught_up(J.enrolments_stream(spark, f"{landing}/pings", out, ckpt, max_files=2))
    got = spark.read.parquet(out).withColumn("submission", F.col("submission").cast("string"))
    d = StudyData(spark, data_dir("sf0.01"))
    expected = d.enrolment_rows().withColumnRenamed("day", "submission")
    assert not diff(got.select(*expected.columns).collect(), expected.collect())


def test_event_counts_stream_restart_does_not_double_count(spark, landing, tmp_root):
    state, ckpt = f"{tmp_root}/state", f"{tmp_root}/ckpt"
    for _ in range(2):
        J.run_until_caught_up(J.event_client_counts_stream(spark, f"{landing}/pings", state, ckpt, max_files=1))
    got = J.event_counts_from_state(spark.read.parquet(state))
    expected = Q.experiment_event_counts_daily(spark, data_dir("sf0.01"))
    assert not diff(got.collect(), expected.collect())


def test_usage_hours_stream(spark, landing, tmp_root):
    J.run_until_caught_up(J.usage_client_totals_stream(spark, f"{landing}/usage", f"{tmp_root}/s", f"{tmp_root}/c", max_files=2))
    got = J.usage_hours_from_state(spark.read.parquet(f"{tmp_root}/s"))
    usage = spark.read.schema(USAGE_SCHEMA).parquet(f"{data_dir('sf0.01')}/main_summary.parquet")
    expected = usage.groupBy(F.col("submission_date_s3").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("client_id").alias("clients"),
        (F.sum(F.coalesce("subsession_length", F.lit(0))) / 3600.0).alias("hours"),
    )
    assert not diff(got.collect(), expected.collect())


def test_dedup_stream_emits_each_document_once(spark, landing, tmp_root):
    J.run_until_caught_up(J.ping_dedup_stream(spark, f"{landing}/pings", f"{tmp_root}/o", f"{tmp_root}/c", max_files=1))
    out = spark.read.parquet(f"{tmp_root}/o")
    pings = spark.read.schema(PING_SCHEMA).parquet(f"{landing}/pings")
    assert out.count() == out.select("documentId").distinct().count() == pings.select("documentId").distinct().count()
    as_json = F.to_json(F.struct(*[F.col(c) for c in out.columns])).alias("j")
    flat = flatten_pings(pings).select(as_json)
    assert out.select(as_json).join(flat, "j", "left_anti").count() == 0


def test_profile_stream_equals_batch_profile(spark, landing, tmp_root):
    d = StudyData(spark, data_dir("sf0.01"))
    queries = J.profile_state_streams(spark, f"{landing}/pings", f"{landing}/usage", d.key, f"{tmp_root}/state", f"{tmp_root}/ckpt", max_files=2)
    for q in queries:
        J.run_until_caught_up(q)
    got = J.profile_from_state(spark, f"{tmp_root}/state")
    assert not diff(got.collect(), d.profile().collect())


def test_json_line_stream_equals_batch_ingest(spark, tmp_root):
    got = Q.pings_json_ingest(spark, data_dir("sf0.01"))
    from pingsmith.streaming import queries as SQ

    streamed = SQ.ping_lines_stream(spark, data_dir("sf0.01"))
    assert not diff(got.collect(), streamed.collect())


def test_experiment_and_container_streams_equal_batch(spark, landing, tmp_root):
    d = StudyData(spark, data_dir("sf0.01"))
    J.run_until_caught_up(J.experiment_events_stream(spark, f"{landing}/pings", d.key, f"{tmp_root}/x", f"{tmp_root}/xc", max_files=3))
    J.run_until_caught_up(J.container_events_stream(spark, f"{landing}/pings", f"{tmp_root}/c", f"{tmp_root}/cc", max_files=3))
    events = spark.read.parquet(f"{tmp_root}/x").withColumn("submission", F.col("submission").cast("string"))
    expected = d.experiment_rows().withColumnRenamed("day", "submission")
    assert not diff(events.select(*expected.columns).collect(), expected.collect())
    containers = spark.read.parquet(f"{tmp_root}/c").withColumn("submission_date", F.col("submission_date").cast("string"))
    expected = d.container_rows().withColumnRenamed("day", "submission_date")
    assert not diff(containers.select(*expected.columns).collect(), expected.collect())


def test_watermarked_hours_only_emit_closed_hours(spark, landing, tmp_root):
    J.run_until_caught_up(J.event_counts_watermarked_stream(spark, f"{landing}/pings", f"{tmp_root}/h", f"{tmp_root}/hc"))
    hours = spark.read.parquet(f"{tmp_root}/h")
    assert hours.where("hour_end <= hour_start or events <= 0").count() == 0
    assert hours.count() == hours.select("hour_start", "event").distinct().count()
    d = StudyData(spark, data_dir("sf0.01"))
    from pingsmith.functions import columns as C

    timed = d.experiment_rows(decrypt=False).where(C.parse_iso_millis(F.col("client_timestamp")).isNotNull()).count()
    assert 0 < hours.agg(F.sum("events")).first()[0] <= timed


def test_dedup_stream_across_a_restart_and_late_copies(spark, tmp_root):
    pings = spark.read.schema(PING_SCHEMA).parquet(f"{data_dir('sf0.01')}/pings.parquet")
    landing = f"{tmp_root}/landing"
    first = pings.where("submissionDate < '20240601'")
    first.write.parquet(f"{landing}/part1")
    out, ckpt = f"{tmp_root}/o", f"{tmp_root}/c"
    J.run_until_caught_up(J.ping_dedup_stream(spark, f"{landing}/*", out, ckpt))
    # After the stop, a later file lands holding the rest plus re-sent copies of early documents.
    pings.where("submissionDate >= '20240601'").unionByName(first.limit(50)).write.parquet(f"{landing}/part2")
    J.run_until_caught_up(J.ping_dedup_stream(spark, f"{landing}/*", out, ckpt))
    stored = spark.read.parquet(out)
    assert stored.count() == stored.select("documentId").distinct().count()
    assert stored.count() == pings.select("documentId").distinct().count()


def test_json_line_stream_quarantines_exactly_the_rejected_lines(spark, tmp_root):
    from pingsmith.sources.json_lines import parse_ping_lines, rejected_lines

    lines_path = f"{data_dir('sf0.01')}/ping_lines.parquet"
    J.run_all_until_caught_up(
        J.ping_lines_stream(spark, lines_path, f"{tmp_root}/store", f"{tmp_root}/quarantine", f"{tmp_root}/ckpt")
    )
    lines = spark.read.parquet(lines_path)
    expected = rejected_lines(parse_ping_lines(lines))
    got = spark.read.parquet(f"{tmp_root}/quarantine")
    assert not diff(got.select("value", "reason").collect(), expected.collect())
    stored = spark.read.schema(PING_SCHEMA).parquet(f"{tmp_root}/store").count()
    assert stored + got.count() == lines.count()


def test_watermark_drops_rows_later_than_the_lateness(spark, tmp_root):
    from tests.builders import experiment_event, write_tables

    def event(doc, created):
        return experiment_event(doc, "20240601", "c1", "enabled", created=created)

    # Made-up pings: a first file reaching 10:30, then late rows at 09:15 (inside two hours)
    # and 06:15 (beyond it), then a much later row that moves the watermark on.
    first = [event("a", "2024-06-01T08:10:00.000Z"), event("b", "2024-06-01T10:30:00.000Z")]
    second = [event("c", "2024-06-01T09:15:00.000Z"), event("d", "2024-06-01T06:15:00.000Z")]
    third = [event("e", "2024-06-01T20:00:00.000Z")]
    landing, out, ckpt = f"{tmp_root}/landing", f"{tmp_root}/out", f"{tmp_root}/ckpt"
    for i, rows in enumerate((first, second, third)):
        write_tables(spark, f"{tmp_root}/t{i}", rows)
        spark.read.parquet(f"{tmp_root}/t{i}/pings.parquet").write.parquet(f"{landing}/part{i}")
        J.run_until_caught_up(J.event_counts_watermarked_stream(spark, f"{landing}/*", out, ckpt, lateness="2 hours"))
    hours = {r["hour_start"].hour: r["events"] for r in spark.read.parquet(out).collect()}
    assert hours.get(9) == 1 and hours.get(8) == 1 and hours.get(10) == 1
    assert 6 not in hours


def test_a_clock_ahead_of_its_submission_day_drops_no_other_event(spark, tmp_root):
    from tests.builders import experiment_event, write_tables

    # Made-up pings: the second file's events are in time, though the first has a clock a year ahead.
    files = [
        [("a", "2024-06-01T08:10:00.000Z"), ("ahead", "2025-06-01T08:10:00.000Z")],
        [("b", "2024-06-01T08:40:00.000Z"), ("c", "2024-06-01T23:59:00.000Z")],
    ]
    landing, out, ckpt = f"{tmp_root}/landing", f"{tmp_root}/out", f"{tmp_root}/ckpt"
    for i, rows in enumerate(files):
        pings = [experiment_event(doc, "20240601", "c1", "enabled", created=created) for doc, created in rows]
        write_tables(spark, f"{tmp_root}/t{i}", pings)
        spark.read.parquet(f"{tmp_root}/t{i}/pings.parquet").write.parquet(f"{landing}/part{i}")
        J.run_until_caught_up(J.event_counts_watermarked_stream(spark, f"{landing}/*", out, ckpt))
    assert {(str(r["hour_start"]), r["events"]) for r in spark.read.parquet(out).collect()} == {("2024-06-01 08:00:00", 2)}


def test_profile_stream_revises_rows_across_a_restart(spark, tmp_root):
    base = data_dir("sf0.01")
    d = StudyData(spark, base)
    pings = spark.read.schema(PING_SCHEMA).parquet(f"{base}/pings.parquet")
    usage = spark.read.schema(USAGE_SCHEMA).parquet(f"{base}/main_summary.parquet")
    cut = "20240525"
    state, ckpt = f"{tmp_root}/state", f"{tmp_root}/ckpt"
    # Later days land after a stop; the restart must revise rows built from the first part.
    pings.where(F.col("submissionDate") < cut).write.parquet(f"{tmp_root}/pings/part1")
    usage.where(F.col("submission_date_s3") < cut).write.parquet(f"{tmp_root}/usage/part1")
    J.run_all_until_caught_up(J.profile_state_streams(spark, f"{tmp_root}/pings/*", f"{tmp_root}/usage/*", d.key, state, ckpt))
    early = J.profile_from_state(spark, state).count()
    pings.where(F.col("submissionDate") >= cut).write.parquet(f"{tmp_root}/pings/part2")
    usage.where(F.col("submission_date_s3") >= cut).write.parquet(f"{tmp_root}/usage/part2")
    J.run_all_until_caught_up(J.profile_state_streams(spark, f"{tmp_root}/pings/*", f"{tmp_root}/usage/*", d.key, state, ckpt))
    final = J.profile_from_state(spark, state)
    assert early < final.count()
    assert not diff(final.collect(), d.profile().collect())
