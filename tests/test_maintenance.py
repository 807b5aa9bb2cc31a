"""Upkeep of stored tables: readers, reruns and runs that stop half-way."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pingsmith.plans import maintenance as M
from pingsmith.sources import day_tables
from pingsmith.sources.day_tables import DayTable, read_current
from pingsmith.sources.pings import PING_SCHEMA
from pingsmith.sources.sinks import write_days
from pingsmith.sources.tables import UnusableKeyError
from tests.builders import enrolment, ping

ROWS = "client_id string, n int, submission string"
# Made-up keys.
OLD, NEW = "fedcba9876543210", "0123456789abcdef01234567"
KEY_LINES = "line_no long, value string"


def content(df):
    return Counter(map(tuple, df.collect()))


class Interrupted(Exception):
    pass


@pytest.fixture()
def stop_after(monkeypatch):
    """Lets a number of rewrites succeed, one day each, and ends the run at the next one."""
    replace = DayTable.replace
    monkeypatch.setattr(day_tables, "DAYS_PER_STEP", 1)

    def limit(rewrites):
        left = [rewrites]

        def counted(self, *args, **kw):
            if left[0] == 0:
                raise Interrupted
            left[0] -= 1
            replace(self, *args, **kw)

        monkeypatch.setattr(DayTable, "replace", counted)

    yield limit


@pytest.fixture()
def store(spark, tmp_root):
    def build(rows, schema=ROWS, name="t", key="submission", files=4):
        return write_days(spark.createDataFrame(rows, schema), os.path.join(tmp_root, name), key, files)

    return build


def test_compaction_keeps_rows_and_rests(spark, store):
    rows = [("a", i % 7, f"2024060{i % 3}") for i in range(90)] + [(None, None, "20240601")] * 3
    path = store(rows, files=10)
    old_reader = DayTable(spark, path)
    before = old_reader.file_counts()
    assert max(before.values()) > 1
    report = {r.day: r for r in M.compact_days(DayTable(spark, path)).collect()}
    table = DayTable(spark, path)
    assert content(table.read()) == Counter(rows) == content(old_reader.read())  # the old files are still there
    assert {d: (r.rows, r.files) for d, r in report.items()} == {"20240600": (30, 1), "20240601": (33, 1), "20240602": (30, 1)}
    assert all(r.bytes > 0 for r in report.values()) and table.file_counts() == dict.fromkeys(before, 1)
    M.compact_days(table)
    assert DayTable(spark, path).days == table.days  # nothing was written again
    assert len(table.superseded()) == 3


def test_files_follow_from_size(spark, store):
    path = store([(f"client {i}", i, "20240601") for i in range(20000)], files=30)
    report = M.compact_days(DayTable(spark, path), file_bytes=20_000).first()
    assert report.rows == 20000 and 1 < report.files <= 1 + report.bytes // 20_000


def test_a_day_with_enough_rows_has_its_number_of_files(spark, store):
    path = store([(f"client {i}", i, f"2024060{i % 2}") for i in range(4000)], files=80)
    assert DayTable(spark, path).file_counts() == {"20240600": 80, "20240601": 80}


def test_failed_write_and_daily_rerun(spark, store):
    path = store([("a", 1, "20240601"), ("b", 1, "20240602")])
    table = DayTable(spark, path)
    failing = table.read(["20240601"]).withColumn("n", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing, ["20240601"])
    assert content(DayTable(spark, path).read()) == {("a", 1, "20240601"): 1, ("b", 1, "20240602"): 1}
    table.replace(table.read().where("client_id = 'b'"), ["20240601", "20240602"], "checked")
    assert content(DayTable(spark, path).read()) == {("b", 1, "20240602"): 1} == content(read_current(spark, path))
    store([("c", 2, "20240601")])  # the daily job writes the day again
    table = DayTable(spark, path)
    assert content(table.read()) == {("c", 2, "20240601"): 1, ("b", 1, "20240602"): 1}
    assert {d: v.state for d, v in table.days.items()} == {"20240601": None, "20240602": "checked"}


def encrypted(spark, texts, key):
    """Texts padded with NULs to whole blocks and encrypted without further padding."""
    rows = spark.createDataFrame([(t + "\0" * (-len(t) % 16),) for t in texts], "t string")
    blocks = F.substring(F.aes_encrypt("t", F.lit(key), F.lit("ECB"), F.lit("PKCS")), F.lit(1), F.length("t"))
    return [r[0] for r in rows.select(F.base64(blocks)).collect()]


def test_key_rotation_survives_a_stop(spark, store, stop_after):
    ids = ["one|17", "two", "a partner ID of more than one block|5"]
    odd = [None, "", "no base64!", "AAAA"]
    keys = spark.createDataFrame([(3, ""), (2, f"# previous: {OLD}"), (1, NEW), (4, "# previous: later")], KEY_LINES)
    days = ["20240601", "20240602", "20240603"]
    events = [(c, "stale", "stale", d) for d in days for c in encrypted(spark, ids, OLD) + odd]
    path = store(events, "enc_partner_udid string, partner_udid string, partner_client_id string, submission string")
    stop_after(2)
    with pytest.raises(Interrupted):
        M.rotate_key(DayTable(spark, path), keys)
    stop_after(1)
    got = M.rotate_key(DayTable(spark, path), keys)
    new = list(zip(encrypted(spark, ids, NEW), ids, ["one", "two", "a partner ID of more than one block"]))
    unchanged = [(None, None, None), ("", "", ""), ("no base64!", None, None), ("AAAA", None, None)]
    assert content(got) == Counter((*r, d) for d in days for r in new + unchanged)
    stop_after(0)
    assert content(M.rotate_key(DayTable(spark, path), keys)) == content(got)
    M.compact_days(DayTable(spark, path))  # finds one file a day; a marked day stays marked
    plan = M.reencrypted(got, *(M.require_usable_key(k) for k in (keys, M.previous_key_lines(keys))))
    assert OLD not in (text := plan._jdf.queryExecution().toString()) and NEW not in text


@pytest.mark.parametrize("lines", [[(1, NEW)], [(1, NEW), (2, "# previous: short")], [(1, "short"), (2, f"# previous: {OLD}")]])
def test_key_rotation_needs_both_keys(spark, store, stop_after, lines):
    path = store([("AAAA", None, None, "20240601")], "enc_partner_udid string, partner_udid string, partner_client_id string, submission string")
    stop_after(0)
    with pytest.raises(UnusableKeyError):
        M.rotate_key(DayTable(spark, path), spark.createDataFrame(lines, KEY_LINES))


def setting(doc, day, client, enabled):
    row = list(ping(doc, "main", day, client))
    row[7] = (("de", enabled), (None,))
    return tuple(row)


@pytest.mark.parametrize("rewrites", [0, 1, 2, 3, 4])
def test_purge_ends_the_same_after_any_stop(spark, store, stop_after, rewrites):
    pings = spark.createDataFrame(
        [setting("1", "20240601", "out", True), setting("2", "20240602", "out", True), setting("3", "20240602", "out", False),
         setting("4", "20240603", "out", None), setting("5", "20240601", "back", False), setting("6", "20240602", "back", True),
         setting("7", "20240602", "", False), setting("8", "20240602", None, False), enrolment("9", "20240601", "in")],
        PING_SCHEMA,
    )
    clients = [("out", "20240601"), ("out", "20240601"), ("back", "20240601"), (None, "20240601"), ("", "20240601"), ("in", "20240602"), ("out", "20240603")]
    events = [("out", "p", "20240601"), ("out", "", "20240602"), ("back", "p", "20240602"), ("back", "q", "20240603"), (None, None, "20240603")]
    log = [("p|1", None, "d"), ("p", "", "d"), ("q", "", "d"), (None, "20240601", "d20240601"), ("P|1", "20240601", "d20240601")]
    stores = [
        (store(clients, "client_id string, submission string", "enrolments"), "submission"),
        (store(events, "client_id string, partner_client_id string, submission string", "events"), "submission"),
        (store(log, "udid string, day string, log_day string", "log", "log_day"), "log_day"),
    ]
    tables = lambda: [DayTable(spark, path, key) for path, key in stores]
    stop_after(rewrites)
    with pytest.raises(Interrupted):
        M.purge_opted_out(pings, *tables())
    stop_after(9)
    report = {tuple(r)[:2]: tuple(r)[2:] for r in M.purge_opted_out(pings, *tables()).collect()}
    if rewrites == 0:
        assert report == {
            ("search_log", None): (1, 0), ("search_log", ""): (1, 1), ("search_log", "20240601"): (0, 2),
            ("stored_enrolments", "20240601"): (2, 3), ("stored_enrolments", "20240602"): (0, 1), ("stored_enrolments", "20240603"): (1, 0),
            ("stored_events", "20240601"): (1, 0), ("stored_events", "20240602"): (1, 1), ("stored_events", "20240603"): (0, 2),
        }
    left = [content(t.read()) for t in tables()]
    assert left == [Counter(r for r in clients if r[0] != "out"), Counter(r for r in events if r[0] != "out"), Counter(log[2:])]
    stop_after(0)
    again = M.purge_opted_out(pings, *tables())
    assert again.agg(F.sum("removed")).first()[0] == 0
