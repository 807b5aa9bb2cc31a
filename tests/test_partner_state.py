"""Partner searches by the latest add-on event, against a plain search through all events."""

import random
from datetime import datetime, timezone

from pingsmith.operators.partner_state import MS_PER_HOUR, STATE_EVENTS, searches_by_last_event

START = 1_717_200_000_000  # 2024-06-01 00:00 UTC
SEARCHES = "partner_client_id string, date string, is_search boolean"
EVENTS = "partner_client_id string, client_timestamp string, event string"


def iso(ms):
    return datetime.fromtimestamp(ms / 1000, timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.") + f"{ms % 1000:03d}Z"


def test_equals_a_search_through_all_events(spark):
    rng = random.Random(5)
    # Few different times, so searches and events meet in the same hour and at the same millisecond.
    times = [START + rng.randrange(72) * MS_PER_HOUR + rng.choice([0, 1, 1800_000, MS_PER_HOUR - 1]) for _ in range(60)]
    partners = ["p", "P", "", "q", "only searches"]
    searches = [(rng.choice(partners), str(rng.choice(times)), rng.random() < 0.5) for _ in range(500)]
    events = [(rng.choice(partners[:4]), rng.choice(times), rng.choice([*STATE_EVENTS, "click"])) for _ in range(60)]
    expected = {}
    for partner, ms, is_search in searches:
        before = [(t, e) for p, t, e in events if p == partner and t <= int(ms) and e in STATE_EVENTS]
        day = datetime.fromtimestamp(int(ms) / 1000, timezone.utc).strftime("%Y%m%d")
        row = expected.setdefault((day, max(before)[1] if before else None), [0, 0, set()])
        row[0] += 1
        row[1] += is_search
        row[2].add(partner)
    unused = [(None, str(START), True), ("p", None, True), ("p", "soon", True)]
    bad_times = [("p", "2024-06-01", "enabled"), ("p", None, "enabled"), (None, iso(START), "enabled")]
    rows = [(p, iso(t), e) for p, t, e in events]
    got = searches_by_last_event(
        spark.createDataFrame(searches + unused, SEARCHES), spark.createDataFrame(rows * 2 + bad_times, EVENTS)
    ).collect()
    assert {(r.day, r.last_event): [r.selections, r.searches, r.partners] for r in got} == {
        k: [n, s, len(p)] for k, (n, s, p) in expected.items()
    }
    assert len(got) == len(expected)
