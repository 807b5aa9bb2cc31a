"""The streamed profile table rewrites only what a batch touches and always equals a rebuild."""

import pytest

from pingsmith.sources.study import StudyData
from pingsmith.streaming import jobs as J
from pingsmith.streaming.profile_table import ProfileTable
from tests.builders import enrolment, experiment_event, usage, write_tables
from tests.compare import diff


class Landing:
    """Landing folders that files are added to one after the other, and the streams over them."""

    def __init__(self, spark, root):
        self.spark, self.root, self.files = spark, root, 0

    def add(self, pings=(), usage_rows=()):
        path = write_tables(self.spark, f"{self.root}/tables/{self.files}", pings, usage_rows)
        for name, rows in (("pings", pings), ("main_summary", usage_rows)):
            if rows or not self.files:
                self.spark.read.parquet(f"{path}/{name}.parquet").write.parquet(f"{self.root}/{name}/part{self.files}")
        self.files += 1
        key = StudyData(self.spark, path).key
        J.run_all_until_caught_up(
            J.profile_state_streams(self.spark, f"{self.root}/pings/*", f"{self.root}/main_summary/*", key, self.state, f"{self.root}/checkpoint")
        )

    @property
    def state(self):
        return f"{self.root}/state"

    def expected(self):
        """The profile by the batch job over everything that landed."""
        paths = {"pings": f"{self.root}/pings/*", "main_summary": f"{self.root}/main_summary/*"}
        return StudyData(self.spark, f"{self.root}/tables/0", **paths).profile().collect()


@pytest.fixture()
def landing(spark, tmp_root):
    # Made-up clients: each is enrolled, sends an event and has usage before and after it.
    clients = [f"c{i}" for i in range(12)]
    made = Landing(spark, tmp_root)
    pings = [p for c in clients for p in (enrolment(f"e{c}", "20240601", c), experiment_event(f"x{c}", "20240601", c, "enabled"))]
    made.add(pings, [usage(c, day, 3600, searches=[("e", "urlbar", 2)]) for c in clients for day in ("20240510", "20240530", "20240602")])
    return made


def test_a_small_batch_rewrites_only_its_clients_buckets(spark, landing):
    assert len(ProfileTable(spark, landing.state, n_buckets=32).refresh()) > 5
    # An earlier event moves the first day of c3, which lets its usage of 10 May into the lookback.
    landing.add([experiment_event("early", "20240515", "c3", "addonInstalled")])
    table = ProfileTable(spark, landing.state)
    before = {r["client_id"]: r["file"] for r in _files(table)}
    assert len(table.refresh()) == 1
    after = {r["client_id"]: r["file"] for r in _files(table)}
    assert {c for c in after if after[c] != before[c]} >= {"c3"}
    assert any(after[c] == before[c] for c in after)
    assert not diff(table.read().collect(), landing.expected())
    assert table.read().where("client_id = 'c3' and date = '20240510'").count() == 1
    assert table.refresh() == []


def _files(table):
    return table.read().selectExpr("client_id", "_metadata.file_path as file").distinct().collect()


def test_an_interrupted_refresh_is_done_again(spark, landing, monkeypatch):
    table = ProfileTable(spark, landing.state)
    table.refresh()
    earlier = table.read().collect()
    landing.add([], [usage("c1", "20240603", 60), usage("new", "20240603", 60), usage(None, "20240603", 60)])

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr("pingsmith.streaming.profile_table.profile_from_partials", stop)
        with pytest.raises(RuntimeError):
            ProfileTable(spark, landing.state).refresh()
    assert not diff(ProfileTable(spark, landing.state).read().collect(), earlier)
    landing.add([enrolment("en", "20240604", "new"), experiment_event("xn", "20240604", "new", "disabled")])
    table = ProfileTable(spark, landing.state)
    table.refresh()
    assert not diff(table.read().collect(), landing.expected())


def test_tables_without_rows_give_an_empty_profile(spark, tmp_root):
    made = Landing(spark, tmp_root)
    table = ProfileTable(spark, made.state)
    assert table.refresh() == [] and table.read().count() == 0
    made.add()
    table = ProfileTable(spark, made.state)
    assert table.refresh() == [] and table.read().count() == 0


def test_live_counters_rewrite_only_changed_days(spark, tmp_root):
    # Made-up usage: the second file changes one of two days, and brings a row without a client.
    files = [[usage("a", "20240601", 3600), usage("b", "20240602", 3600)], [usage("a", "20240602", 1800), usage(None, "20240602", 1800)]]
    landing, out = f"{tmp_root}/landing", f"{tmp_root}/out"
    seen = []
    for i, rows in enumerate([[], *files]):
        write_tables(spark, f"{tmp_root}/t{i}", (), rows)
        spark.read.parquet(f"{tmp_root}/t{i}/main_summary.parquet").write.parquet(f"{landing}/part{i}")
        J.run_until_caught_up(J.usage_client_totals_stream(spark, f"{landing}/*", out, f"{tmp_root}/checkpoint"))
        stored = spark.read.parquet(out)
        seen.append({f.split("stored_day=")[1].split("/")[0]: f for f in stored.inputFiles() if "stored_day=" in f})
        totals = {r["day"]: (r["rows"], r["clients"], r["hours"]) for r in J.usage_hours_from_state(stored).collect()}
    assert totals == {"20240601": (1, 1, 1.0), "20240602": (3, 2, 2.0)}
    assert seen[0] == {} and seen[1]["20240601"] == seen[2]["20240601"] and seen[1]["20240602"] != seen[2]["20240602"]
