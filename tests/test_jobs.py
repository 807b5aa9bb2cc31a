"""Daily jobs, sinks, the resumable backfill and idempotent JSON ingestion."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from pingsmith.plans import backfill as BF
from pingsmith.plans import daily as D
from pingsmith.plans import ingest as I
from pingsmith.plans import queries as Q
from pingsmith.sources.json_lines import parse_ping_lines
from pingsmith.sources.sinks import day_path, table_path, write_days
from pingsmith.sources.study import StoredStudyData, StudyData
from pingsmith.sources.tables import UnusableKeyError, read_search_log
from tests.builders import enrolment, experiment_event, write_tables
from tests.compare import diff
from tests.conftest import data_dir


def parquet_files(path):
    return glob.glob(os.path.join(path, "*.parquet"))


@pytest.fixture(scope="module")
def sf(spark):
    return StudyData(spark, data_dir("sf0.01"))


def busiest_day(d):
    return d.pings().groupBy("submissionDate").count().orderBy(F.desc("count")).first()["submissionDate"]


def test_daily_run_writes_each_table_and_reports_rows(spark, sf, tmp_root):
    day = busiest_day(sf)
    report = {r["table_name"]: r["rows"] for r in D.daily_report(sf, tmp_root, day).collect()}
    assert report["testpilot"] == sf.enrolment_rows().where(F.col("day") == day).count()
    assert report["testpilottest"] == sf.experiment_rows().where(F.col("day") == day).count()
    assert report["search"] == sf.search_log.count()
    assert len(parquet_files(day_path(tmp_root, "testpilot", day))) == 1
    assert len(parquet_files(table_path(tmp_root, "search"))) == 1
    assert 1 <= len(parquet_files(day_path(tmp_root, "testpilottest", day))) <= 80


def test_rerun_replaces_only_its_day_and_empty_rerun_clears_it(spark, tmp_root):
    root = os.path.join(tmp_root, "in")
    pings = [enrolment("a", "20240101", "c1"), enrolment("b", "20240102", "c2"), enrolment("c", "20240102", "c3")]
    d = StudyData(spark, write_tables(spark, root, pings))
    out = os.path.join(tmp_root, "out")
    D.run_enrolments(d, out, "20240101")
    D.run_enrolments(d, out, "20240102")
    D.run_enrolments(d, out, "20240102")
    assert spark.read.parquet(day_path(out, "testpilot", "20240102")).count() == 2
    assert spark.read.parquet(day_path(out, "testpilot", "20240101")).count() == 1
    empty = StudyData(spark, write_tables(spark, os.path.join(tmp_root, "in2"), [enrolment("a", "20240101", "c1")]))
    D.run_enrolments(empty, out, "20240102")
    assert spark.read.parquet(day_path(out, "testpilot", "20240102")).count() == 0
    assert spark.read.parquet(day_path(out, "testpilot", "20240101")).count() == 1


def test_dry_run_writes_nothing(spark, sf, tmp_root):
    enrol, events, search = D.run_daily(sf, tmp_root, busiest_day(sf), save=False)
    assert enrol.count() >= 0 and events.count() >= 0 and search.count() > 0
    assert os.listdir(tmp_root) == []


def test_default_day_is_yesterday_utc():
    import datetime

    assert D.yesterday_utc(datetime.date(2024, 3, 1)) == "20240229"


def test_bad_key_fails_before_reading_pings(spark, tmp_root):
    d = StudyData(spark, write_tables(spark, tmp_root, [experiment_event("x", "20240101", "c", "enabled")], key="short"))
    with pytest.raises(UnusableKeyError):
        D.run_experiment_events(d, os.path.join(tmp_root, "out"), "20240101")


def test_key_text_stays_out_of_plans(spark, sf):
    plan = sf.experiment_rows()._jdf.queryExecution().toString()
    key = sf.key_lines.orderBy("line_no").first()["value"]
    assert key not in plan


def test_backfill_equals_daily_jobs_and_resumes(spark, sf, tmp_root):
    days = sorted(r["submissionDate"] for r in sf.pings().select("submissionDate").distinct().collect())
    first, last = days[0], days[5]
    stopped = os.path.join(tmp_root, "stopped")
    BF.backfill(sf, stopped, first, last, stop_after=1)
    resumed = {tuple(r) for r in BF.backfill(sf, stopped, first, last).collect()}
    again = {tuple(r) for r in BF.backfill(sf, stopped, first, last).collect()}
    straight = {tuple(r) for r in BF.backfill(sf, os.path.join(tmp_root, "straight"), first, last).collect()}
    assert resumed == straight == again
    assert len(straight) == 3 * 6
    expected = {("testpilot", d): sf.enrolment_rows().where(F.col("day") == d).count() for d in days[:6]}
    assert {(t, d): n for t, d, n in straight if t == "testpilot"} == expected


def test_json_ingest_is_idempotent_and_complete(spark, sf, tmp_root):
    lines = I.landed_lines(spark, sf.path("ping_lines"))
    store, quarantine = os.path.join(tmp_root, "store"), os.path.join(tmp_root, "quarantine")
    I.ingest_ping_lines(spark, lines, store, quarantine)
    n_store, n_q = I.read_store(spark, store).count(), I.read_quarantine(spark, quarantine).count()
    assert n_store + n_q == lines.count()
    I.ingest_ping_lines(spark, lines, store, quarantine)
    assert (I.read_store(spark, store).count(), I.read_quarantine(spark, quarantine).count()) == (n_store, n_q)
    assert n_store == parse_ping_lines(lines).where("reason is null").count()


def test_json_typing_is_strict(spark):
    # Made-up JSON lines for the test.
    lines = [
        '{"documentId":"d1","docType":"testpilottest","submissionDate":"20240615","appName":"Firefox",'
        '"environment":{"settings":{"telemetryEnabled":"true","locale":"de"}},'
        '"payload":{"payload":{"userContextId":"3","clickedContainerTabCount":4,"event":7},"extra":1},"unknown":true}',
        '{"documentId":"d2","docType":"main","submissionDate":"20240615","appName":"Firefox","clientId":"caf\\u00e9"}',
        '{"documentId":"","docType":"main","submissionDate":"20240615","appName":"Firefox"}',
        "[]", "null", "{}", "", "{truncated", None,
    ]
    parsed = parse_ping_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    rows = parsed.collect()
    accepted = [r for r in rows if r["reason"] is None]
    assert [r["ping"]["documentId"] for r in accepted] == ["d1", "d2"]
    d1 = accepted[0]["ping"]
    assert d1["environment"]["settings"]["telemetryEnabled"] is None
    assert d1["environment"]["settings"]["locale"] == "de"
    assert d1["payload"]["payload"]["userContextId"] is None
    assert d1["payload"]["payload"]["clickedContainerTabCount"] == 4
    assert d1["payload"]["payload"]["event"] is None
    assert accepted[1]["ping"]["clientId"] == "café"
    assert len(rows) == len(lines)


def test_a_line_is_one_object_and_nested_leaves_are_typed(spark):
    # Made-up JSON lines for the test.
    start = '{"documentId":"d","docType":"main","submissionDate":"20240615","appName":"Firefox"'
    nested = (
        ',"payload":{"events":[{"event":5,"object":"o"},7,{"event":"e"}]},'
        '"environment":{"addons":{"activeAddons":{"x":{"version":3},"y":{"version":"1"},"z":4}}}}'
    )
    tails = ["} garbage", '}{"b":1}', '},{"b":1}', "}]", "},1] x", "}  ", nested]
    lines = spark.createDataFrame([(start + tail,) for tail in tails], "value string")
    rows = {r["line"][len(start):]: r for r in parse_ping_lines(lines).collect()}
    assert [rows[tail]["reason"] for tail in tails] == ["not_json"] * 5 + [None] * 2
    ping = rows[nested]["ping"]
    assert ping["payload"]["events"] == [(None, "o"), None, ("e", None)]
    assert ping["environment"]["addons"]["activeAddons"] == {"x": (None,), "y": ("1",), "z": None}


def test_registered_profile_round_trips_through_its_table(spark, sf):
    from pingsmith.plans import queries as Q
    stored = Q.profile_daily(spark, data_dir("sf0.01"))
    assert stored.schema.simpleString() == sf.profile().schema.simpleString()
    assert not diff(stored.collect(), sf.profile().collect())


def test_all_day_extract_is_the_union_of_one_day_jobs(spark, sf):
    from pingsmith.plans import queries as Q
    days = [r["submissionDate"] for r in sf.pings().select("submissionDate").distinct().collect()]
    union = None
    for day in days:
        one = D.enrolments_for_day(sf, day)
        union = one if union is None else union.unionByName(one)
    assert not diff(union.collect(), Q.enrolments_daily(spark, data_dir("sf0.01")).collect())


def test_key_from_a_text_file_is_its_first_line(spark, tmp_root):
    from pingsmith.sources.tables import key_check, read_key_lines

    path = os.path.join(tmp_root, "key.txt")
    with open(path, "w") as f:
        # A made-up key for the test, then a comment line.
        f.write("0123456789abcdef\n# rotated keys live elsewhere\n")
    lines = read_key_lines(spark, path)
    check = key_check(lines).first()
    assert (check["lines"], check["key_bytes"], check["usable"]) == (2, 16, True)


def test_json_ping_store_reads_like_the_ingested_lines(spark, sf, tmp_root):
    from pingsmith.sources.pings import flatten_pings, read_pings
    path = os.path.join(tmp_root, "lines")
    sf.ping_lines.where("value is not null").write.text(path)
    got = flatten_pings(read_pings(spark, path, fmt="json"))
    expected = flatten_pings(I.read_store(spark, _ingested(spark, sf, tmp_root)))
    assert not diff(got.collect(), expected.collect())


def _ingested(spark, sf, root):
    store = os.path.join(root, "store")
    I.ingest_ping_lines(spark, I.landed_lines(spark, sf.path("ping_lines")), store, os.path.join(root, "quarantine"))
    return store


def test_backfill_stopped_before_any_table_reports_zero_rows(spark, sf, tmp_root):
    days = sorted(r["submissionDate"] for r in sf.pings().select("submissionDate").distinct().collect())[:2]
    rows = BF.backfill(sf, tmp_root, days[0], days[-1], stop_after=0).collect()
    assert len(rows) == 3 * len(days) and all(r["rows"] == 0 for r in rows)


def test_backfill_empties_a_stored_day_that_has_no_rows_any_more(spark, tmp_root):
    # Made-up pings: the first day's rows were stored by an earlier run, and its only ping is gone since.
    write_tables(spark, f"{tmp_root}/old", [enrolment("a", "20240601", "c1"), enrolment("b", "20240602", "c2")])
    write_tables(spark, f"{tmp_root}/new", [enrolment("b", "20240602", "c2")])
    out = f"{tmp_root}/out"
    earlier = StudyData(spark, f"{tmp_root}/old").enrolment_rows().withColumnRenamed("day", "submission")
    write_days(earlier, table_path(out, "testpilot"), "submission")
    stored = BF.backfill(StudyData(spark, f"{tmp_root}/new"), out, "20240601", "20240602").collect()
    assert {r["day"]: r["rows"] for r in stored if r["table_name"] == "testpilot"} == {"20240601": 0, "20240602": 1}


def test_profile_from_stored_tables_equals_the_profile_from_pings(spark, sf, tmp_root):
    write_days(sf.enrolment_rows().withColumnRenamed("day", "submission"), f"{tmp_root}/enrolments", "submission")
    write_days(sf.experiment_rows().withColumnRenamed("day", "submission"), f"{tmp_root}/events", "submission")
    stored = StoredStudyData(
        spark, main_summary=sf.path("main_summary"), stored_enrolments=f"{tmp_root}/enrolments", stored_events=f"{tmp_root}/events"
    )
    profile = stored.profile()
    assert "aes_decrypt" not in profile._jdf.queryExecution().toString()
    assert not diff(profile.collect(), sf.profile().collect())


def test_registered_profile_from_stored_tables_reads_the_given_tables(spark):
    from pingsmith.plans import queries as Q

    for tables in ("sf0.01", "odd"):
        rows = Q.profile_from_stored_tables(spark, data_dir(tables))
        assert rows.count() == rows.select("client_id", "date").distinct().count() > 0
        assert all("/profile_daily/" in file for file in rows.inputFiles())  # read back from its table


def test_a_failed_write_leaves_the_old_rows(spark, tmp_root):
    from pingsmith.sources.sinks import write_day, write_snapshot

    old = spark.range(3).withColumnRenamed("id", "n")
    failing = spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("n"))
    day = write_day(old, tmp_root, "t", "20240101")
    table = write_snapshot(old, os.path.join(tmp_root, "snapshot"))
    for write in (lambda: write_day(failing, tmp_root, "t", "20240101"), lambda: write_snapshot(failing, table)):
        with pytest.raises(Exception, match="stop"):
            write()
    assert spark.read.parquet(day).count() == spark.read.parquet(table).count() == 3


def test_a_snapshot_of_one_file_is_copied_without_a_shuffle(spark, tmp_root):
    from pingsmith.sources.sinks import staged, write_snapshot
    from tests.test_plans import plan_text

    rows = spark.range(0, 1000, 1, 8).selectExpr("id", "if(id % 3 = 0, null, cast(id % 7 as string)) as x")
    for df in (rows, rows.where("id < 0")):
        plan = plan_text(staged(df))
        assert "Scan parquet" in plan and "Exchange" not in plan
        table = write_snapshot(df, f"{tmp_root}/t")
        assert len(parquet_files(table)) == 1
        assert not diff(spark.read.parquet(table).collect(), df.collect())
    assert len(parquet_files(write_snapshot(rows, f"{tmp_root}/t", files=3))) == 3


def test_a_line_that_lands_again_is_stored_again(spark, tmp_root):
    landing, store = os.path.join(tmp_root, "landing"), os.path.join(tmp_root, "store")
    # A made-up line; it repeats a key, whose last value counts.
    line = '{"documentId":"x","documentId":"d","docType":"t","submissionDate":"20240101","appName":"Firefox"}'
    for landed in (1, 2):
        spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # the same files again add nothing
            I.ingest_ping_lines(spark, I.landed_lines(spark, landing), store, f"{store}-rejected")
        assert [r["documentId"] for r in I.read_store(spark, store).collect()] == ["d"] * landed


def test_partitioned_writes_size_their_files_by_the_data(spark, tmp_root):
    from pingsmith.sources.sinks import by_partition

    # One day has most of the rows.
    rows = spark.range(0, 400_000, 1, 16).select(F.when(F.col("id") % 20 == 0, F.col("id") % 7).otherwise(9).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    try:
        by_partition(rows, "day").write.partitionBy("day").parquet(f"{tmp_root}/t")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {d: len(parquet_files(f"{tmp_root}/t/day={d}")) for d in (0, 1, 9)}
    assert files[0] == files[1] == 1 and 2 <= files[9] <= 16


@pytest.mark.parametrize(
    "stored, plain",
    [
        (Q.stored_enrolments, Q.enrolments_daily),
        (Q.stored_experiment_events, Q.experiment_events_daily),
        (Q.stored_container_events, Q.container_events_daily),
    ],
)
def test_stored_daily_tables_hold_every_row(spark, stored, plain):
    got, expected = stored(spark, data_dir("sf0.001")), plain(spark, data_dir("sf0.001"))
    assert got.columns == expected.columns
    assert all("/submission" in f for f in got.inputFiles())
    assert not diff(got.collect(), expected.collect())


def test_a_search_log_without_line_breaks_is_split_among_tasks(spark, tmp_root):
    # A made-up log of one file.
    rows = spark.range(20000).selectExpr("concat('id', id, '|1') as udid", "cast(id as string) as start_time")
    rows.coalesce(1).write.option("header", True).csv(tmp_root + "/log")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        whole, split = (read_search_log(spark, tmp_root + "/log", "csv", multi_line=m) for m in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.exceptAll(whole).isEmpty() and split.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
