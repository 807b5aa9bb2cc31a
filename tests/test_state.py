"""History, latest-state upserts and the profile merge equal their one-pass versions."""

import random

import pytest
from pyspark.sql import functions as F

from pingsmith.operators import history as H
from pingsmith.plans import profile_merge as PM
from pingsmith.sources.study import StudyData
from tests.compare import diff
from tests.conftest import data_dir


def test_latest_state_upserts_in_any_order_equal_one_pass(spark):
    d = StudyData(spark, data_dir("sf0.01"))
    rows = d.enrolment_rows().cache()
    days = sorted(r["day"] for r in rows.select("day").distinct().collect())
    random.Random(3).shuffle(days)
    state = None
    for day in days[:8] + days[:2]:
        update = H.latest_state_for_rows(rows.where(F.col("day") == day))
        state = update if state is None else H.upsert_latest(state, update)
    expected = H.client_latest(rows.where(F.col("day").isin(days[:8])))
    assert not diff(H.latest_state_view(state).collect(), expected.collect())
    rows.unpersist()


def test_history_extended_by_a_later_day_equals_full_history(spark):
    d = StudyData(spark, data_dir("sf0.01"))
    profile = d.profile().cache()
    last = profile.agg(F.max("date")).first()[0]
    before = H.client_attributes_history(profile.where(F.col("date") < last))
    extended = H.extend_history(before, profile.where(F.col("date") == last))
    assert not diff(extended.collect(), H.client_attributes_history(profile).collect())
    profile.unpersist()


def test_history_refuses_a_day_before_its_end(spark):
    # Made-up profile rows.
    day = lambda d: spark.createDataFrame([("c", d, "release", "Linux")], "client_id string, date string, channel string, os string")
    history = H.client_attributes_history(day("20240610"))
    assert H.extend_history(history, day("20240610")).first()["valid_to"] == "20240610"
    with pytest.raises(Exception, match="before the stored history's end"):
        H.extend_history(history, day("20240605")).collect()


def test_profile_merge_equals_rebuild_and_rerun_changes_nothing(spark, tmp_root):
    d = StudyData(spark, data_dir("sf0.01"))
    days = sorted(r["submissionDate"] for r in d.pings().select("submissionDate").distinct().collect())
    day = days[len(days) // 2]
    merged = PM.upsert_day_from_scratch(d, tmp_root, day)
    rebuilt = d.restrict(until=day).profile()
    assert not diff(merged.collect(), rebuilt.collect())
    again = PM.merged_profile(d, merged, day)
    assert not diff(again.collect(), rebuilt.collect())
