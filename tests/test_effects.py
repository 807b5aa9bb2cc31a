"""Effects of the add-on on made-up clients, worked out by hand."""

import os

import pytest

from pingsmith.operators import effects as E
from pingsmith.sources.study import StudyData
from tests.builders import enrolment, experiment_event, usage, write_tables

ENROLMENTS = "client_id string, addon_version string, day string"
HOUR = 3600


@pytest.fixture()
def study(spark, tmp_root):
    def build(pings, rows):
        return StudyData(spark, write_tables(spark, os.path.join(tmp_root, "in"), pings, rows))

    return build


def test_effect_is_the_difference_of_the_changes(study):
    pings = [enrolment("a", "20240110", "in"), experiment_event("b", "20240110", "in", "enabled"),
             enrolment("c", "20240110", "one"), experiment_event("d", "20240110", "one", "enabled")]
    twice = [("g", "urlbar", 5), ("g", "urlbar", 2), ("g", "menu", None)]
    rows = [
        usage("in", "20240103", HOUR, searches=twice), usage("in", "20240110", 4 * HOUR), usage("in", "20240116", HOUR),
        usage("in", "20240102", 9 * HOUR), usage("in", "20240117", 9 * HOUR),  # outside both weeks
        usage("in", "20240111", 90_000), usage("in", "20240111", -1),  # left out by length
        usage("one", "20240110", HOUR),  # no usage before
        usage("other", "20240109", 3 * HOUR), usage("other", "20240112", None, searches=[("y", "menu", 7)]),
    ]
    d = study(pings, rows)
    got = {r.measure: tuple(r)[2:] for r in E.addon_effect_by_cohort(d.cohort, d.usage).collect()}
    assert got == {"hours": (1, 1, 4.0, -3.0, 7.0), "searches": (1, 1, -2.0, 7.0, -9.0)}


def test_a_day_counts_for_every_version_change_near_it(spark, study):
    enrolments = [("a", "1.0", "20240101"), ("a", "2.0", "20240105"), ("a", "1.0", "20240107"), ("a", "9", "2024010"),
                  ("b", "1.0", "20240101"), ("b", "2.0", "20240301")]
    rows = [usage("a", "20240104", HOUR), usage("a", "20240106", 2 * HOUR), usage("a", "20240106", 90_000), usage("b", "20240101", HOUR)]
    got = E.version_change_usage(spark.createDataFrame(enrolments, ENROLMENTS), study([], rows).usage)
    # The upgrade of a has 1 hour before and 2 after it, that of b none; the way back has 3 and 0.
    assert sorted(map(tuple, got.collect())) == [("1.0", "2.0", 2, 2, 0.5, 1.0), ("2.0", "1.0", 1, 1, 3.0, 0.0)]


def test_survival_with_silent_clients(study):
    first = "20240101"
    clients = {"u1": ("20240103", None), "u2": ("20240105", None), "s1": (None, "20240104"), "s2": (None, "20240110"), "s3": (None, "20231230")}
    pings, rows = [], []
    for c, (gone, last) in clients.items():
        pings += [enrolment(f"e{c}", first, c), experiment_event(f"x{c}", first, c, "enabled")]
        pings += [experiment_event(f"g{c}", gone, c, "addonUninstalled")] if gone else []
        rows += [usage(c, last, 1)] if last else []
    expected = [(0, 5, 0, 1, 1.0), (2, 4, 1, 0, 0.75), (3, 3, 0, 1, 0.75), (4, 2, 1, 0, 0.375), (9, 1, 0, 1, 0.375)]
    d = study(pings * 2, rows * 2)  # repeated rows change nothing
    got = E.addon_survival_curve(d.enrolment_rows(), d.experiment_rows(decrypt=False), d.usage).orderBy("days")
    assert [tuple(r) for r in got.collect()] == expected
