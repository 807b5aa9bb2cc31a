"""Approximate reports within their error bounds, graph components, sampling and models."""

import random

import pytest
from pyspark.sql import functions as F

from pingsmith.operators import approx as A
from pingsmith.operators import graph as G
from pingsmith.operators import metrics as M
from pingsmith.operators import ml as ML
from pingsmith.operators.sampling import sample_clients
from pingsmith.plans import queries as Q
from pingsmith.sources.study import StudyData
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def d(spark):
    return StudyData(spark, data_dir("sf0.1"))


def test_distinct_client_estimates(d):
    est = A.approx_distinct_clients_daily(d.pings())
    exact = d.pings().groupBy(F.col("submissionDate").alias("submission_date"), F.col("docType").alias("doc_type")).agg(
        F.count_distinct("clientId").alias("exact")
    )
    rows = est.join(exact, ["submission_date", "doc_type"]).collect()
    assert len(rows) == est.count() == exact.count()
    errors = [abs(r["clients_estimate"] - r["exact"]) / max(r["exact"], 1) for r in rows]
    assert max(errors) <= 0.05 and sum(errors) / len(errors) <= 0.02
    assert all(r["clients_estimate"] == r["exact"] for r in rows if r["exact"] <= 1000)


def test_distinct_partner_estimates(spark):
    d = StudyData(spark, data_dir("sf0.01"))
    rows = d.experiment_rows()
    exact = rows.where(F.length("partner_client_id") > 0).groupBy("day").agg(F.count_distinct("partner_client_id").alias("exact"))
    got = A.approx_distinct_partner_ids(rows).join(exact, "day", "left").collect()
    assert all(r["partners_estimate"] == (r["exact"] or 0) for r in got)


def test_quantiles_within_rank_error(d):
    got = {r["channel"]: r for r in A.approx_session_hours_quantiles(d.usage).collect()}
    values = d.usage.where("subsession_length is not null").select("normalized_channel", (F.col("subsession_length") / 3600.0).alias("h")).toPandas()
    for channel, g in values.groupby("normalized_channel", dropna=False):
        key = None if channel != channel else channel
        r = got[key]
        hs = g["h"].tolist()
        n = len(hs)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = sum(1 for h in hs if h <= r[col])
            assert (q - 0.01) * n - 1 <= rank <= (q + 0.01) * n + 1


def test_top_engines_cover_every_heavy_hitter(d):
    from pingsmith.operators.rollup import search_sums

    exact = search_sums(d.usage.select("search_counts"), []).where("engine is not null").groupBy("engine").agg(F.sum("searches").cast("bigint").alias("s")).toPandas()
    total = exact["s"].sum()
    got = {r["engine"]: r for r in A.approx_top_engines(d.usage).collect()}
    for _, row in exact.iterrows():
        if row["s"] >= 0.05 * total:
            assert row["engine"] in got
        if row["s"] < 0.04 * total:
            assert row["engine"] not in got
    for engine, r in got.items():
        assert abs(r["searches_estimate"] - exact.set_index("engine").loc[engine, "s"]) <= 0.01 * total


def test_components_match_union_find(spark):
    d = StudyData(spark, data_dir("sf0.01"))
    id_map = M.partner_id_map(d.experiment_rows())
    edges = [(r["client_id"], r["partner_client_id"]) for r in id_map.collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, p in edges:
        parent[find(("c", c))] = find(("p", p))
    groups = {}
    for c, _ in edges:
        groups.setdefault(find(("c", c)), set()).add(c)
    expected = {c: min(members) for members in groups.values() for c in members}
    got = {r["client_id"]: r for r in G.partner_identity_components(id_map).collect()}
    assert {c: r["component"] for c, r in got.items()} == expected
    for r in got.values():
        assert r["component_clients"] == len(groups[find(("c", r["client_id"]))])


def test_components_on_a_long_chain(spark):
    # A made-up path graph c0 - p0 - c1 - p1 - ... whose diameter needs many rounds.
    edges = [(f"c{i:02d}", f"p{i:02d}") for i in range(12)] + [(f"c{i + 1:02d}", f"p{i:02d}") for i in range(11)]
    df = spark.createDataFrame(edges, "client_id string, partner_client_id string")
    rows = G.partner_identity_components(df).collect()
    assert {r["component"] for r in rows} == {"c00"}
    assert {(r["component_clients"], r["component_partners"]) for r in rows} == {(12, 12)}


def test_sample_is_reproducible_and_keeps_whole_clients(spark):
    profile = StudyData(spark, data_dir("sf0.01")).profile().cache()
    a = sample_clients(profile, 0.1, 42)
    b = sample_clients(profile, 0.1, 42)
    ids = {r["client_id"] for r in a.select("client_id").distinct().collect()}
    assert ids == {r["client_id"] for r in b.select("client_id").distinct().collect()}
    assert a.count() == profile.join(a.select("client_id").distinct(), "client_id", "left_semi").count()
    n = profile.select("client_id").distinct().count()
    assert abs(len(ids) - 0.1 * n) <= 3 * (0.09 * n) ** 0.5
    profile.unpersist()


def test_uninstall_model_scores_and_auc(spark):
    scored = Q.uninstall_model(spark, data_dir("sf0.1"))
    rows = scored.collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert {r["split"] for r in rows} == {"train", "test"}
    test_share = sum(r["split"] == "test" for r in rows) / len(rows)
    assert 0.2 <= test_share <= 0.4
    auc = ML.held_out_auc(scored)
    if len(rows) >= 2000:
        assert auc >= 0.58


def test_usage_segments_cover_every_profiled_client(spark):
    d = StudyData(spark, data_dir("sf0.01"))
    seg = ML.client_usage_segments(d.profile())
    assert seg.count() == d.profile().select("client_id").distinct().count()
    assert set(r["segment_name"] for r in seg.select("segment_name").distinct().collect()) <= {"inactive", "searcher", "heavy", "light"}


@pytest.mark.parametrize("order", ["rising", "falling", "shuffled"])
def test_long_chain_is_one_component_in_any_order(spark, order):
    # A made-up chain of 300 clients, each sharing a partner ID with the next.
    names = [f"c{i:03d}" for i in range(300)]
    if order == "falling":
        names.reverse()
    elif order == "shuffled":
        random.Random(7).shuffle(names)
    edges = [(c, f"p{i:03d}") for i, c in enumerate(names)] + [(c, f"p{i:03d}") for i, c in enumerate(names[1:])]
    df = spark.createDataFrame(edges, "client_id string, partner_client_id string")
    labels = G.client_components(df).collect()
    assert len(labels) == 300
    assert {r["component"] for r in labels} == {"c000"}
