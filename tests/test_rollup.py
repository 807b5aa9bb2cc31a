"""The client-day profile: a hand-worked case, brute-force pair counts and the merge laws."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pingsmith.operators import rollup as R
from pingsmith.sources.study import StudyData
from tests.builders import enrolment, experiment_event, usage, write_tables
from tests.conftest import data_dir

DAY = "20240120"


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("worked"))
    pings = [
        enrolment("p1", DAY, "a"),
        enrolment("p2", DAY, "a"),
        experiment_event("p3", DAY, "a", "enabled"),
        experiment_event("p4", DAY, "a", "disabled"),
        experiment_event("p5", DAY, "a", "disabled"),
        enrolment("p6", DAY, "b"),
        experiment_event("p7", DAY, "b", "addonInstalled"),
        experiment_event("p8", DAY, "b", "Enabled"),
    ]
    rows = [
        usage("a", "20240105", 60, True),
        usage("a", "20240106", 3600, True),
        usage("a", DAY, 1800, None, [("g", "urlbar", 9), ("g", "urlbar", 2)]),
        usage("a", DAY, None, None, [("g", "urlbar", 3)]),
        usage("a", DAY, 5400, True, [("y", "searchbar", 0)]),
        usage("a", "20240301", None, False, []),
        usage("a", "bad", 60, True, s3="20240121"),
        usage("z", DAY, 60, True),
    ]
    return StudyData(spark, write_tables(spark, root, pings, rows))


def by_key(df):
    return {(r["client_id"], r["date"]): r for r in df.collect()}


def test_worked_profile(worked):
    got = by_key(worked.profile())
    assert set(got) == {("a", "20240106"), ("a", DAY), ("a", "20240301"), ("b", DAY)}
    a6, a20, a3, b20 = got[("a", "20240106")], got[("a", DAY)], got[("a", "20240301")], got[("b", DAY)]
    assert (a6["session_hours"], a6["is_default_browser"], a6["search_counts"], a6["addon_enabled"]) == (1.0, True, {}, None)
    assert a20["session_hours"] == 2.0 and a20["is_default_browser"] is None
    assert {(k["engine"], k["source"]): v for k, v in a20["search_counts"].items()} == {("g", "urlbar"): 5}
    assert (a20["addon_enabled"], a20["addon_disabled"], a20["test_installed"]) == (2, 4, 0)
    assert (a3["session_hours"], a3["is_default_browser"], a3["search_counts"]) == (0.0, False, {})
    assert (b20["session_hours"], b20["is_default_browser"], b20["search_counts"]) == (None, None, {})
    assert (b20["addon_enabled"], b20["addon_disabled"], b20["test_installed"]) == (0, 0, 1)
    assert b20["has_addon"] is True and b20["addon_version"] == "1.0"


def test_worked_profile_options(worked):
    compat = by_key(worked.profile(compat=True))[("a", DAY)]
    assert (compat["addon_enabled"], compat["addon_disabled"]) == (4, 4)
    dedup = by_key(worked.profile(dedupe_enrolments=True))[("a", DAY)]
    assert (dedup["addon_enabled"], dedup["addon_disabled"]) == (1, 2)


def test_worked_reconcile(worked):
    rows = {r["date"]: r.asDict() for r in R.reconcile(worked.usage_side, worked.event_side()).collect()}
    assert rows[DAY] == {"date": DAY, "profile_rows": 2, "usage_rows": 1, "event_rows": 2, "overlap_rows": 1, "clients": 2}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_event_side_equals_brute_force_pairs(spark, table_set):
    """Counts over explicitly built enrolment x event pairs equal the pre-aggregated join."""
    d = StudyData(spark, data_dir(table_set))
    enrol = d.enrolment_rows().where("client_id is not null").toPandas()
    events = d.experiment_rows().where("client_id is not null").toPandas()
    pairs = enrol.merge(events, on=["client_id", "day"], suffixes=("_e", "_x"))
    expected = {}
    for (client, day), g in pairs.groupby(["client_id", "day"]):
        counts = tuple(int((g["event_x"] == ev).sum()) for _, ev in R.EVENT_COUNTS)
        triple = max(
            tuple(((v is not None and v == v), v if (v is not None and v == v) else 0) for v in t)
            for t in zip(g["partner_client_id"], g["has_addon_e"], g["addon_version_e"])
        )
        expected[(client, day)] = (tuple(v if ok else None for ok, v in triple), counts)
    got = {}
    for r in d.event_side().collect():
        got[(r["client_id"], r["day"])] = (
            (r["partner_client_id"], r["has_addon"], r["addon_version"]),
            tuple(r[name] for name, _ in R.EVENT_COUNTS),
        )
    assert got == expected


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_profile_laws(spark, table_set):
    d = StudyData(spark, data_dir(table_set))
    u, v = d.usage_side, d.event_side()
    profile = d.profile()
    n = profile.count()
    assert n == profile.select("client_id", "date").distinct().count()
    overlap = u.withColumnRenamed("submission_date", "date").join(v.withColumnRenamed("day", "date"), ["client_id", "date"]).count()
    assert n == u.count() + v.count() - overlap
    reconciled = R.reconcile(u, v).where("usage_rows + event_rows - overlap_rows != profile_rows").count()
    assert reconciled == 0


def test_profile_does_not_depend_on_partitioning(spark):
    d = StudyData(spark, data_dir("sf0.01"))
    before = d.profile().select(F.sha2(F.to_json(F.struct("*")), 256).alias("h")).toPandas()["h"].sort_values().tolist()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = d.profile().select(F.sha2(F.to_json(F.struct("*")), 256).alias("h")).toPandas()["h"].sort_values().tolist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_usage_side_hot_client_is_exact(spark, tmp_path):
    """One client holding most usage rows still gets exact sums (partial aggregation, no sampling)."""
    pings = [enrolment("e1", DAY, "hot"), experiment_event("x1", DAY, "hot", "enabled")]
    rows = [usage("hot", DAY, 60, True, [("g", "urlbar", 1)], doc=f"h{i}") for i in range(3000)]
    rows += [usage("hot", DAY, None, False, None, doc="n")]
    d = StudyData(spark, write_tables(spark, str(tmp_path), pings, rows))
    r = d.usage_side.collect()[0]
    assert r["session_hours"] == pytest.approx(3000 * 60 / 3600)
    assert r["is_default_browser"] is True
    assert list(r["search_counts"].values()) == [3000]
    assert pd.notna(r["channel"])


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_partner_link_coverage_equals_brute_force(spark, table_set):
    from pingsmith.operators import metrics as M

    d = StudyData(spark, data_dir(table_set))
    events = d.experiment_rows().select("day", "partner_client_id").toPandas()
    logged = {p for p in d.search_typed.select("partner_client_id").toPandas()["partner_client_id"] if p}
    got = {r["day"]: r for r in M.partner_link_coverage_daily(d.experiment_rows(), d.search_typed).collect()}
    assert set(got) == set(events["day"])
    for day, g in events.groupby("day"):
        ids = {p for p in g["partner_client_id"] if isinstance(p, str) and p}
        r = got[day]
        assert r["events"] == len(g)
        assert r["events_with_partner"] == sum(1 for p in g["partner_client_id"] if isinstance(p, str) and p)
        assert r["partner_ids"] == len(ids)
        assert r["linked_ids"] == len(ids & logged)


def test_salted_join_spreads_a_hot_key_and_equals_the_plain_join(spark):
    from tests.compare import diff

    # Made-up rows: one key holds most of them.
    rows = spark.createDataFrame([("hot" if i % 10 else f"k{i}", i) for i in range(4000)], "client_id string, v long")
    per_key = rows.select("client_id").distinct().withColumn("first_day", F.lit("20240101"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        salted = R.salted_join(rows, per_key, "client_id", F.xxhash64("v"))
        tasks = salted.where("client_id = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
        assert tasks > 1
        assert not diff(salted.collect(), rows.join(per_key, "client_id").collect())
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
