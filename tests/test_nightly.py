"""The nightly run: equal to a rebuild, however the lines land and wherever a run stops."""

import json
import os

import pytest

from pingsmith.plans import ingest as I
from pingsmith.plans.nightly import STEPS, NightlyRun, Stopped, current_profile
from pingsmith.sources.sinks import table_path
from pingsmith.sources.study import StudyData
from tests.builders import ADDON, enrolment, experiment_event, usage, write_tables
from tests.compare import canon_rows, diff
from tests.conftest import data_dir


def line(doc, doc_type, day, client, **payload):
    """A made-up landed ping."""
    ping = {"documentId": doc, "docType": doc_type, "submissionDate": day, "appName": "Firefox", "clientId": client}
    addons = {"addons": {"activeAddons": {ADDON: {"version": "2.0"}}}}
    return json.dumps({**ping, "meta": {"submissionDate": day}, "environment": addons, "payload": payload})


def event(doc, day, client, name):
    return line(doc, "testpilottest", day, client, test=ADDON, payload={"event": name})


LINES = [
    [
        line("n1", "testpilot", "20240110", "c2", test="@testpilot-addon", events=[{"event": "enabled", "object": ADDON}]),
        event("n2", "20240110", "c2", "enabled"),
        "{broken",
    ],
    # An earlier first day for c1, a line that landed before, and one that repeats a key.
    [event("n3", "20240103", "c1", "disabled"), event("n2", "20240110", "c2", "enabled"), '{"docType": "x", ' + event("n4", "20240110", "c2", "enabled")[1:]],
]


@pytest.fixture()
def study(spark, tmp_root):
    pings = [enrolment("a", "20240105", "c1"), experiment_event("b", "20240105", "c1", "enabled"), enrolment("c", "20240103", "c1")]
    rows = [usage(c, d, 3600) for c in ("c1", "c2", "c3") for d in ("20231220", "20240101", "20240110")]
    root = write_tables(spark, os.path.join(tmp_root, "in"), pings, rows)
    land(spark, root, [])
    return StudyData(spark, root)


def land(spark, root, lines):
    rows = spark.createDataFrame([(x,) for x in lines], "value string")
    rows.coalesce(1).write.mode("append").parquet(f"{root}/ping_lines.parquet")


def rebuilt(spark, study, tmp_root):
    store = os.path.join(tmp_root, "straight")
    I.ingest_ping_lines(spark, I.landed_lines(spark, study.path("ping_lines")), store, f"{store}-rejected")
    return canon_rows(study.restrict(more_pings=store).profile().collect())


def test_equals_a_rebuild_when_lines_land_in_one_run_or_in_several(spark, study, tmp_root):
    base = os.path.dirname(study.path("pings"))
    several = NightlyRun(study, os.path.join(tmp_root, "several"))
    several.run()
    assert canon_rows(current_profile(spark, several.root).collect()) == canon_rows(study.profile().collect())
    for lines in LINES:
        land(spark, base, lines)
        several.run()
    one = NightlyRun(study, os.path.join(tmp_root, "one"))
    one.run()
    expected = rebuilt(spark, study, tmp_root)
    for run in (several, one):
        assert canon_rows(current_profile(spark, run.root).collect()) == expected
        assert I.read_store(spark, f"{run.root}/pings").count() == 5
        assert I.read_quarantine(spark, f"{run.root}/quarantine").count() == 1
        events = spark.read.parquet(table_path(run.root, "testpilottest"))
        assert {(str(r[0]), r[1]) for r in events.groupBy("submission").count().collect()} == {("20240103", 1), ("20240110", 3)}
    # Once more over the same files: neither the store nor the profile changes.
    before = os.listdir(f"{one.root}/profile")
    one.run()
    assert os.listdir(f"{one.root}/profile") == before and I.read_store(spark, f"{one.root}/pings").count() == 5


def test_a_run_stopped_after_any_step_is_taken_up(spark, study, tmp_root):
    base = os.path.dirname(study.path("pings"))
    run = NightlyRun(study, os.path.join(tmp_root, "out"))
    run.run()
    land(spark, base, LINES[0] + LINES[1])
    for step in STEPS:
        with pytest.raises(Stopped):
            run.run(stop_after=step)
    run.run()
    assert canon_rows(current_profile(spark, run.root).collect()) == rebuilt(spark, study, tmp_root)
    assert I.read_store(spark, f"{run.root}/pings").count() == 5


def test_landed_lines_are_parsed_once(spark, study, tmp_root, monkeypatch):
    from pingsmith.plans import nightly
    from pingsmith.sources.json_lines import parse_ping_lines

    parsed = []

    def counted(*args, **kwargs):
        parsed.append(args)
        return parse_ping_lines(*args, **kwargs)

    for module in (I, nightly):
        monkeypatch.setattr(module, "parse_ping_lines", counted, raising=False)
    run = NightlyRun(study, os.path.join(tmp_root, "out"))
    run.run()
    assert len(parsed) == 1


def test_new_usage_alone_updates_the_profile(spark, study, tmp_root):
    run = NightlyRun(study, os.path.join(tmp_root, "out"))
    run.run()
    later = spark.createDataFrame([usage("c1", "20240120", 60)], study.usage.schema)
    later.write.mode("append").parquet(study.path("main_summary"))
    fresh = StudyData(spark, os.path.dirname(study.path("pings")))
    NightlyRun(fresh, run.root).run()
    assert canon_rows(current_profile(spark, run.root).collect()) == canon_rows(fresh.profile().collect())


def test_registered_run_equals_a_rebuild(spark, tmp_root):
    from pingsmith.plans.queries import nightly_run

    study = StudyData(spark, data_dir("sf0.001"))
    store = os.path.join(tmp_root, "store")
    I.ingest_ping_lines(spark, I.landed_lines(spark, study.path("ping_lines")), store, f"{store}-rejected")
    problem = diff(nightly_run(spark, data_dir("sf0.001")).collect(), study.restrict(more_pings=store).profile().collect())
    assert not problem, problem
