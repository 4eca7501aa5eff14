"""The users table and the erasure of users, compared with plain Python.  All event rows are made up."""

import random
import re
from datetime import datetime, timedelta

import pytest

from eventfold import jobs
from eventfold.operators import analytics, components, erasure

START = datetime(2024, 1, 1)
NAMES = ["event_id", "domain_userid", "user_id", "derived_tstamp", "event", "app_id", "mkt_source", "mkt_medium",
         "mkt_campaign", "source_relation"]
COLUMNS = ", ".join(f"{n} {'timestamp' if n == 'derived_tstamp' else 'string'}" for n in NAMES)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(9)
    out = []
    for i in range(900):
        out.append(dict(zip(NAMES, (
            f"e{i}" if i else None, pick.choice(["busy"] * 9 + [None] * 9 + ["", "1"] + [f"d{n}" for n in range(120)]),
            pick.choice([None] * 400 + ["1", "", " U3", "u3 "] + [f"u{n}" for n in range(40)]),
            pick.choice([START + timedelta(minutes=10 * pick.randrange(900))] * 15 + [None]),
            pick.choice(["page_view", "unstruct", None]), pick.choice(["web", "ios", "é", None]),
            pick.choice(["ads", "", None, None]), pick.choice(["cpc", None]), pick.choice(["x", None]), "web.pages"))))
    return out


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[n] for n in NAMES) for r in rows], COLUMNS)


def people_of(rows):
    """Groups of ids that rows link, each id as (column, value)."""
    groups = []
    for r in rows:
        ids = {(c, r[c]) for c in ("user_id", "domain_userid") if r[c] is not None}
        if ids:
            joined = [g for g in groups if g & ids]
            groups = [g for g in groups if not g & ids] + [ids.union(*joined)]
    return groups


def sessions_of(times):
    return sum(a is None or b - a > timedelta(minutes=30) for a, b in zip([None, *times], times))


def test_user_table_equals_plain_python(spark, rows):
    want = []
    for ids in people_of(rows):
        mine = [r for r in rows if any((c, r[c]) in ids for c in ("user_id", "domain_userid"))]
        users, devices = (sorted(v for c, v in ids if c == name) for name in ("user_id", "domain_userid"))
        times = sorted(r["derived_tstamp"] for r in mine if r["derived_tstamp"])
        sessions = sum(sessions_of(sorted(r["derived_tstamp"] for r in mine if r["domain_userid"] == d and r["derived_tstamp"]))
                       for d in devices)
        first = min((r for r in mine if r["mkt_source"] is not None and r["derived_tstamp"]), default={},
                    key=lambda r: (r["derived_tstamp"], r["event_id"] is not None, r["event_id"] or ""))
        want.append(((users or [None])[0], (devices or [None])[0], len(users), len(devices), len(mine),
                     sum(r["event"] == "page_view" for r in mine), sessions, (times or [None])[0], (times or [None])[-1],
                     sorted({r["app_id"] for r in mine} - {None}),
                     *(first.get(c) for c in ("mkt_source", "mkt_medium", "mkt_campaign"))))
    got = analytics.build_user_table(frame(spark, rows)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert len(want) > 10 and analytics.build_user_table(frame(spark, [])).isEmpty()


def erased_ids(rows, asked):
    same = lambda user: user.strip(" ").lower()
    asked = {same(u) for u in asked if u is not None}
    for r in rows:
        if r["user_id"] is not None:
            if same(r["user_id"]) in asked:
                yield r["event_id"], "user"
        elif r["domain_userid"] is not None:
            users = {same(o["user_id"]) for o in rows if o["domain_userid"] == r["domain_userid"] and o["user_id"] is not None}
            if users and users <= asked:
                yield r["event_id"], "device"


def test_erasure_equals_plain_python(spark, rows, tmp_path):
    asked = [" u3", "U5 ", "u5", "1", "u7", "u8", "u9", "u11", None, "nobody"]
    events, ids = frame(spark, rows), spark.createDataFrame([(u,) for u in asked], "id string")
    kept, log = erasure.erase_users(events, ids, str(tmp_path / "once"))
    want = dict(erased_ids(rows, asked))
    assert {r["event_id"]: r["reason"] for r in log.collect()} == want and set(want.values()) == {"user", "device"}
    assert log.count() == len(want) and log.columns == ["event_id", "source_relation", "reason"]
    stays = frame(spark, [r for r in rows if r["event_id"] not in want])
    assert kept.exceptAll(stays).isEmpty() and kept.count() == stays.count()
    again, nothing = erasure.erase_users(kept, ids, str(tmp_path / "twice"))
    assert nothing.isEmpty() and again.count() == kept.count()
    assert erasure.erase_users(events, ids.limit(0), str(tmp_path / "none"))[1].isEmpty()


def test_erased_rows_leave_nothing_personal_on_disk(spark, rows, tmp_path):
    erasure.erase_users(frame(spark, rows), spark.createDataFrame([("u3",)], "id string"), str(tmp_path / "events"))
    stored = spark.read.parquet(str(tmp_path / "events")).where("erased = 'true'")
    assert not stored.isEmpty()
    assert stored.where("coalesce(user_id, domain_userid, app_id, mkt_source, event) is not null").isEmpty()


def test_users_hold_all_events_of_known_users_and_devices(spark, sf001):
    users = jobs.build_user_table(spark, sf001)
    known = jobs.all_app_events(spark, sf001).where("user_id is not null or domain_userid is not null")
    assert users.agg({"events": "sum"}).first()[0] == known.count()
    assert users.select("user_id", "domain_userid").distinct().count() == users.count()


def test_many_links_are_merged_and_not_broadcast(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b")], "high string, low string")
    plan = components._to_smallest(edges, True, merged=True)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_only_events_that_the_erasure_may_concern_are_joined_with_it(spark):
    events = spark.createDataFrame([("e1", "u1", "d1"), ("e2", None, "d2"), ("e3", None, None)],
                                   "event_id string, user_id string, domain_userid string")
    found = erasure.erasure_reasons(events, spark.createDataFrame([("u1",)], "id string"), filtered_rows=0)
    maybe, others = (found._jdf.queryExecution().analyzed().children().apply(i).toString() for i in (0, 1))
    joined = re.compile(r"_key#\d+ = _who#\d+")
    assert joined.search(maybe) and not joined.search(others)
    assert {r.event_id: r.reason for r in found.collect()} == {"e1": "user", "e2": None, "e3": None}
