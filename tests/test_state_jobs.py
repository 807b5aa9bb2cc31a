"""Stored-table jobs: quarantine split, latest-state upserts, history extension, profile snapshot."""

import glob
import os
import random

from pyspark.sql import functions as F

from pingsmith.operators import history as H
from pingsmith.plans import state_tables as ST
from pingsmith.sources.study import StudyData
from tests.compare import diff
from tests.conftest import data_dir


def test_quarantine_split_is_complete_and_rerunnable(spark, tmp_root):
    d = StudyData(spark, data_dir("odd"))
    day = d.pings().groupBy("submissionDate").count().orderBy(F.desc("count")).first()["submissionDate"]
    clean_path, rejected_path = ST.run_quarantine(d, tmp_root, day)
    ST.run_quarantine(d, tmp_root, day)
    clean, rejected = spark.read.parquet(clean_path), spark.read.parquet(rejected_path)
    total = d.pings(("testpilot", "testpilottest"), day).count()
    assert clean.count() + rejected.count() == total
    assert rejected.where("reason is null").count() == 0
    assert set(clean.columns) >= {"documentId", "payload"}


def test_latest_state_job_any_order_and_rerun(spark, tmp_root):
    d = StudyData(spark, data_dir("sf0.01"))
    days = sorted(r["day"] for r in d.enrolment_rows().select("day").distinct().collect())[:6]
    order = days + [days[2]]
    random.Random(5).shuffle(order)
    stored = None
    for i, day in enumerate(order):
        stored = ST.upsert_latest_day(d, stored, os.path.join(tmp_root, f"v{i}"), day)
    expected = H.client_latest(d.enrolment_rows().where(F.col("day").isin(days)))
    assert not diff(ST.read_latest(d, stored).collect(), expected.collect())


def test_history_job_extends_by_day(spark, tmp_root):
    d = StudyData(spark, data_dir("sf0.01"))
    profile = d.profile().cache()
    days = sorted(r["date"] for r in profile.select("date").distinct().collect())[-5:]
    before = profile.where(F.col("date") < days[0])
    stored = os.path.join(tmp_root, "h0")
    H.client_attributes_history(before).write.parquet(stored)
    for i, day in enumerate(days, start=1):
        stored = ST.extend_history_day(profile, stored, os.path.join(tmp_root, f"h{i}"), day)
    expected = H.client_attributes_history(profile.where(F.col("date") <= days[-1]))
    assert not diff(spark.read.parquet(stored).collect(), expected.collect())
    profile.unpersist()


def test_profile_snapshot_is_one_file_and_replaced(spark, tmp_root):
    d = StudyData(spark, data_dir("sf0.001"))
    path = os.path.join(tmp_root, "profile")
    ST.write_profile(d, path)
    ST.write_profile(d, path)
    assert len(glob.glob(os.path.join(path, "*.parquet"))) == 1
    assert not diff(spark.read.parquet(path).collect(), d.profile().collect())
