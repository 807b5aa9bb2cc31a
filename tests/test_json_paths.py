"""Fields and types that ping lines carry."""

import json

from pingsmith.sources.json_paths import ping_schema_drift, value_paths

# Made-up pings.
HEAD = {"documentId": "d", "docType": "t", "submissionDate": "20240601", "appName": "Firefox"}


def test_types_of_values():
    text = '{"a": 1, "b": 1.0, "c": 1e3, "d": 9223372036854775808, "e": -9223372036854775808, "f": [], "g": [1, "x", [null]], "h": {"": {}}, "i": true, "j": 1, "j": "\\u0061"}'
    assert value_paths(text) == {
        ("a", "integer"), ("b", "decimal"), ("c", "decimal"), ("d", "decimal"), ("e", "integer"), ("f", "array"),
        ("g", "array"), ("g/*", "integer"), ("g/*", "string"), ("g/*", "array"), ("g/*/*", "null"),
        ("h", "object"), ("h/", "object"), ("i", "boolean"), ("j", "string"),
    }


def test_drift_counts_each_line_once(spark):
    addons = {"x@y": {"version": "1"}, "z/w": {"version": 2, "new": None}}
    lines = [
        json.dumps(HEAD | {"environment": {"addons": {"activeAddons": addons}}}),
        json.dumps(HEAD | {"clientId": 7, "payload": {"events": [{"event": "e"}, {"event": "f"}]}}),
        json.dumps(HEAD | {"clientId": None}),
        json.dumps(HEAD) + " more", '["no", "ping"]', "", None,
    ]
    rows = ping_schema_drift(spark.createDataFrame([(v,) for v in lines * 2], "value string")).collect()
    got = {(r.path, r.type): (r.lines, round(r.share, 3), r.expected) for r in rows}
    assert len(got) == len(rows)
    assert got[("documentId", "string")] == (6, 1.0, True)
    assert got[("clientId", "integer")] == (2, 0.333, False)
    assert got[("clientId", "null")] == (2, 0.333, True)
    assert got[("environment/addons/activeAddons/*", "object")] == (2, 0.333, True)
    assert got[("environment/addons/activeAddons/*/version", "string")] == (2, 0.333, True)
    assert got[("environment/addons/activeAddons/*/version", "integer")] == (2, 0.333, False)
    assert got[("environment/addons/activeAddons/*/new", "null")] == (2, 0.333, False)
    assert got[("payload/events/*/event", "string")] == (2, 0.333, True)
    assert not any("more" in path for path, _ in got)
