"""Visits and marketing attribution, compared with plain Python.  All event rows are made up."""

import random
from datetime import datetime, timedelta

import pytest

from eventfold.operators import analytics

START = datetime(2024, 1, 1)
COLUMNS = ("event_id string, domain_userid string, derived_tstamp timestamp, event string, event_name string, "
           "page_urlpath string, mkt_source string, mkt_medium string, mkt_campaign string, user_id string")


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    out = []
    for i in range(1500):
        device = pick.choice(["busy"] * 6 + ["a", "b", "c", "", None])
        minutes = pick.choice([pick.randrange(0, 3000), pick.randrange(0, 90) * 30, pick.randrange(0, 60 * 24 * 90)])
        out.append((pick.choice([f"e{i}", f"é{i}"]) if i else None, device,
                    pick.choice([START + timedelta(minutes=minutes)] * 20 + [None]),
                    pick.choice(["page_view", "unstruct"]), pick.choice(["form_submit", "page_view", "click", None]),
                    pick.choice(["/", "/a", "", None]), pick.choice(["ads", " ads ", "", None, None, None]),
                    pick.choice(["cpc", None]), pick.choice(["x", None]), pick.choice(["u1", "u2", None, None])))
    return out


def sessions_of(rows):
    """(device, session) -> its rows in order."""
    found, previous = {}, {}
    inside = [r for r in rows if r[1] is not None and r[2] is not None]
    for r in sorted(inside, key=lambda r: (r[1], r[2], r[0] is None, (r[0] or "").encode())):
        number, last = previous.get(r[1], (0, None))
        if last is None or r[2] - last > timedelta(minutes=30):
            number += 1
        previous[r[1]] = number, r[2]
        found.setdefault((r[1], number), []).append(r)
    return found


def test_sessions_equal_plain_python(spark, rows):
    got = analytics.sessionize_events(spark.createDataFrame(rows, COLUMNS)).collect()
    want = [(r[0], device, number, place) for (device, number), members in sessions_of(rows).items()
            for place, r in enumerate(members, 1)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_session_table_equals_plain_python(spark, rows):
    want = []
    for (device, number), members in sessions_of(rows).items():
        views = [r for r in members if r[3] == "page_view"]
        pages = [r[5] for r in views if r[5] is not None] or [None]
        campaign = next((r[6:9] for r in members if r[6] is not None), (None,) * 3)
        users = [r[9] for r in members if r[9] is not None] or [None]
        want.append((device, number, members[0][2], members[-1][2], len(members), len(views), pages[0], pages[-1],
                     *campaign, users[-1]))
    got = analytics.build_session_table(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def credited(rows):
    touches = [r for r in rows if None not in (r[1], r[2], r[6])]
    for r in rows:
        if r[4] == "form_submit":
            fitting = [t for t in touches if r[2] and t[1] == r[1] and timedelta(0) <= r[2] - t[2] <= timedelta(hours=720)]
            last = max(fitting, key=lambda t: (t[2], t[0] is not None, (t[0] or "").encode()), default=None)
            yield (*r[:3], *((last[0], last[2], *last[6:9]) if last else (None,) * 5))


def test_submissions_are_credited_to_the_last_touch(spark, rows):
    limit = timedelta(hours=720)
    edge = [("t", "edge", START, "unstruct", "x", None, "mail", None, None, None),
            ("in", "edge", START + limit, "unstruct", "form_submit", None, None, None, None, None),
            ("out", "edge", START + limit + timedelta(microseconds=1), "unstruct", "form_submit", None, None, None, None, None)]
    got = {r["event_id"]: r["touch_event_id"] for r in analytics.attribute_form_submits(
        spark.createDataFrame(edge, COLUMNS)).collect()}
    assert got == {"in": "t", "out": None}
    got = analytics.attribute_form_submits(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(credited(rows), key=repr)


def test_no_side_of_the_session_join_is_collected(spark, rows):
    for build in (analytics.sessionize_events, analytics.build_session_table):
        plan = build(spark.createDataFrame(rows, COLUMNS))._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
