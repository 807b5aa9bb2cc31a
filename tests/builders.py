"""Builders for small, made-up input tables written by the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pingsmith.sources.pings import INNER_PAYLOAD_FIELDS, PING_SCHEMA
from pingsmith.sources.tables import USAGE_SCHEMA

ADDON = "testpilot@partner.example"
# A made-up key for test tables only.
TEST_KEY = "0123456789abcdef"


def ping(
    doc_id: str,
    doc_type: str,
    day: str,
    client: str | None,
    test: str | None = None,
    events: list[tuple[str, str]] | None = None,
    event: str | None = None,
    addons: dict | None = None,
    app: str = "Firefox",
    created: str | None = "2024-01-20T10:00:00.000Z",
    meta_day: str | None = None,
    session: str | None = None,
    **inner,
):
    payload_inner = {n: None for n, _ in INNER_PAYLOAD_FIELDS}
    payload_inner.update(inner)
    payload_inner["event"] = event
    payload_inner["partnerSession"] = session
    return (
        doc_id,
        doc_type,
        day,
        app,
        client,
        created,
        (meta_day if meta_day is not None else day, "DE", "release", "Linux"),
        (("de", True), (addons,)),
        (test, events, tuple(payload_inner[n] for n, _ in INNER_PAYLOAD_FIELDS)),
    )


def enrolment(doc_id, day, client, version="1.0", **kw):
    return ping(doc_id, "testpilot", day, client, "@testpilot-addon", [("enabled", ADDON)], addons={ADDON: (version,)}, **kw)


def experiment_event(doc_id, day, client, event, **kw):
    return ping(doc_id, "testpilottest", day, client, ADDON, event=event, addons={ADDON: ("1.0",)}, **kw)


def usage(client, day, seconds=None, default=None, searches=None, channel="release", os="Linux", engine="e", doc=None, s3=None):
    return (doc or f"d-{client}-{day}-{seconds}", client, day, channel, os, default, seconds, engine, searches, s3 or day)


def write_tables(spark: SparkSession, root: str, pings=(), usage_rows=(), key: str = TEST_KEY, search_rows=None) -> str:
    spark.createDataFrame(list(pings), PING_SCHEMA).write.parquet(f"{root}/pings.parquet")
    spark.createDataFrame(list(usage_rows), USAGE_SCHEMA).write.parquet(f"{root}/main_summary.parquet")
    spark.createDataFrame([(1, key), (2, "# a comment line"), (3, "")], "line_no long, value string").write.parquet(
        f"{root}/cipher_key.parquet"
    )
    if search_rows is not None:
        from pingsmith.sources.tables import SEARCH_LOG_COLUMNS

        spark.createDataFrame(search_rows, ", ".join(f"{c} string" for c in SEARCH_LOG_COLUMNS)).write.parquet(
            f"{root}/search_log.parquet"
        )
    return root
