"""Common add-on sets, with clients whose sets differ from ping to ping."""

from itertools import combinations

from pingsmith.operators.addon_sets import addon_combinations
from tests.builders import ping
from pingsmith.sources.pings import PING_SCHEMA


def test_equals_counting_every_subset(spark):
    running = {
        "a": ["xyz", "xy", "yzw"], "b": ["xyz"], "c": ["xyz"], "d": ["xyzwv"], "e": ["x", "y"], "f": [""], "g": ["wv", "xy"], "h": ["u"],
    }
    pings = [ping(f"{c}{i}", "t", "20240601", c, addons={k: ("1",) for k in s}) for c, sets in running.items() for i, s in enumerate(sets)]
    pings += [ping("none", "t", "20240601", "", addons={"x": ("1",), "y": ("1",)}), ping("null", "t", "20240601", "i")]
    events = spark.createDataFrame([("a", "addonUninstalled"), ("a", "addonUninstalled"), ("b", "enabled"), ("c", "addonUninstalled")], "client_id string, event string")
    got = addon_combinations(spark.createDataFrame(pings * 2, PING_SCHEMA), events, min_share=0.25).collect()
    expected = {}
    for size in range(2, 6):
        for s in combinations("uvwxyz", size):
            clients = {c for c, sets in running.items() if any(set(s) <= set(x) for x in sets)}
            if len(clients) / len(running) >= 0.25:
                expected[s] = (len(clients), len(clients) / len(running), len(clients & {"a", "c"}))
    assert {tuple(r.addons): tuple(r)[1:] for r in got} == expected
    assert len(got) == len(expected) > 4
