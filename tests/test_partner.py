"""Partner-ID reports and de-duplication against brute-force versions in pandas."""

import pytest
from pyspark.sql import functions as F

from pingsmith.functions import columns as C
from pingsmith.operators import metrics as M
from pingsmith.sources.study import StudyData
from tests.conftest import data_dir


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_partner_id_map_and_search_activity(spark, table_set):
    d = StudyData(spark, data_dir(table_set))
    events = d.experiment_rows().select("client_id", "partner_client_id", "day").toPandas()
    ok = events["client_id"].map(lambda v: isinstance(v, str) and v != "") & events["partner_client_id"].map(
        lambda v: isinstance(v, str) and v != ""
    )
    pairs = events[ok].groupby(["client_id", "partner_client_id"])["day"].agg(["min", "max", "count"])
    id_map = M.partner_id_map(d.experiment_rows())
    got = {(r["client_id"], r["partner_client_id"]): (r["first_day"], r["last_day"], r["events"]) for r in id_map.collect()}
    assert got == {k: (v["min"], v["max"], v["count"]) for k, v in pairs.iterrows()}

    log = d.search_typed.select("partner_client_id", "date", "is_search", "autocompleted").toPandas()

    def utc_day(text):
        t = (text or "").strip(" ")
        if not t.lstrip("+-").isdigit() or not t.lstrip("+-").isascii():
            return None
        import datetime

        return (datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=int(t))).strftime("%Y%m%d")

    log = log[log["partner_client_id"].notna()].assign(day=lambda x: x["date"].map(utc_day))
    log = log[log["day"].notna()]
    links = [(c, p) for c, p in got]
    expected = {}
    for client, partner in links:
        for _, row in log[log["partner_client_id"] == partner].iterrows():
            key = (client, row["day"])
            s, q, a = expected.get(key, (0, 0, 0))
            expected[key] = (s + 1, q + int(row["is_search"]), a + int(row["autocompleted"]))
    activity = M.partner_search_activity(d.search_typed, id_map)
    assert {(r["client_id"], r["day"]): (r["selections"], r["searches"], r["autocompleted"]) for r in activity.collect()} == expected


def test_search_sessions_equal_a_row_by_row_count(spark):
    half_hour = 1_800_000
    # Made-up times: pauses of exactly half an hour and just over, around 1970, repeats and the extremes.
    times = [0, 0, half_hour, 2 * half_hour + 1, -1, -half_hour, -3 * half_hour, 2**63 - 1, -(2**63)]
    made_up = spark.createDataFrame(
        [("p", str(t), True, None) for t in times] + [("q", "x", True, True), (None, "5", True, True), ("q", "7", None, True)],
        "partner_client_id string, date string, is_search boolean, autocompleted boolean",
    )
    for typed in (made_up, *(StudyData(spark, data_dir(d)).search_typed for d in ("sf0.01", "odd"))):
        rows = typed.select("partner_client_id", C.lenient_int(F.col("date")).alias("t"), "is_search", "autocompleted").collect()
        expected, open_session = [], None
        for p, t, search, auto in sorted((r[0], r[1], bool(r[2]), bool(r[3])) for r in rows if r[0] is not None and r[1] is not None):
            if open_session is None or open_session[0] != p or t - open_session[2] > half_hour:
                open_session = [p, t, t, 0, 0, 0]
                expected.append(open_session)
            open_session[2:] = [t, open_session[3] + 1, open_session[4] + search, open_session[5] + auto]
        assert sorted(tuple(r) for r in M.partner_search_sessions(typed).collect()) == sorted(map(tuple, expected))
