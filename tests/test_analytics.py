"""Analytics against brute-force versions on small made-up event rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventfold.operators import analytics

BASE = datetime(2024, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for i in range(600):
        dev = rnd.choice(["crawler"] * 6 + ["d1", "d2", "d3", "D1", "d4", "d5"])
        user = rnd.choice([None, None, "u1", "u2", "u3", "u10", " u1"]) if dev != "crawler" else None
        ts = BASE + timedelta(minutes=rnd.choice([0, 5, 29, 30, 31, 45, 90, 600]) * rnd.randint(0, 40))
        if rnd.random() < 0.05:
            ts = None
        rec = None if ts is None else ts + timedelta(seconds=rnd.choice([1, 30, 3600, 90000, -5]))
        out.append((f"e{i:04d}", dev, user, ts, rec, rnd.choice(["web.pages", "ios.screens"]),
                    rnd.choice(["site", "app", None])))
    out.append((None, "d1", "u2", BASE + timedelta(minutes=3), BASE, "web.pages", "site"))
    return out


@pytest.fixture(scope="module")
def events(spark, rows):
    schema = ("event_id string, domain_userid string, user_id string, derived_tstamp timestamp, "
              "collector_tstamp timestamp, source_relation string, app_id string")
    return spark.createDataFrame(rows, schema).repartition(4)


def brute_sessions(rows):
    by_dev = {}
    for r in rows:
        if r[1] is not None and r[3] is not None:
            by_dev.setdefault(r[1], []).append(r)
    out = {}
    for dev, items in by_dev.items():
        items.sort(key=lambda r: (r[3], r[0] is None, r[0] or ""))
        session, index, prev = 0, 0, None
        for r in items:
            if prev is None or (r[3] - prev) > timedelta(minutes=30):
                session, index = session + 1, 0
            index += 1
            prev = r[3]
            out[(dev, r[0], r[3])] = (session, index)
    return out


def test_sessionize_matches_brute_force(events, rows):
    got = {(r.domain_userid, r.event_id, None): (r.session_index, r.event_index)
           for r in analytics.sessionize_events(events).collect()}
    want = {(k[0], k[1], None): v for k, v in brute_sessions(rows).items()}
    assert got == want


def brute_identities(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r[1] is not None:
            find(("d", r[1]))
        if r[1] is not None and r[2] is not None:
            parent[find(("d", r[1]))] = find(("u", r[2]))
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for members in comps.values():
        users = sorted(m[1] for m in members if m[0] == "u")
        devs = [m[1] for m in members if m[0] == "d"]
        for d in devs:
            out[d] = (users[0] if users else None, len(devs))
    return out


def test_stitch_matches_union_find(spark, events, rows):
    got = {r.domain_userid: (r.identity, r.component_devices)
           for r in analytics.stitch_user_identities(spark, events).collect()}
    assert got == brute_identities(rows)
    assert got["crawler"] == (None, 1)


def test_quantiles_within_rank_error(events, rows):
    res = {r.source_relation: r for r in analytics.approx_arrival_delay_quantiles(events).collect()}
    for rel, r in res.items():
        delays = sorted((x[4] - x[3]).total_seconds() for x in rows if x[5] == rel and x[3] and x[4])
        assert r.rows == len(delays)
        n = len(delays)
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = delays[max(0, int((q - 0.01) * n) - 1)]
            hi = delays[min(n - 1, -(-int((q + 0.01) * n * 100) // 100))]
            assert lo <= est <= hi


def test_visitors_within_error(events, rows):
    exact = {}
    for r in rows:
        if r[3] is not None and r[1] is not None:
            exact.setdefault((r[3].date(), r[6]), set()).add(r[1])
    got = {(r.event_date, r.app_id): r.visitors_estimate for r in analytics.approx_daily_visitors(events).collect()}
    assert set(got) == set(exact)
    for k, devs in exact.items():
        assert abs(got[k] - len(devs)) <= 0.05 * len(devs) + 2


def test_volume_anomalies_flags_a_spike(spark):
    days = [(f"e{i}", "x", None, BASE + timedelta(days=d), BASE, "web.pages", "site")
            for d in range(40) for i in range(10 if d != 35 else 200)]
    df = spark.createDataFrame(days, "event_id string, domain_userid string, user_id string, "
                                     "derived_tstamp timestamp, collector_tstamp timestamp, "
                                     "source_relation string, app_id string")
    flagged = analytics.detect_volume_anomalies(df).where("is_anomaly").collect()
    assert [r.event_date.isoformat() for r in flagged] == ["2024-04-05"]


def test_volume_anomalies_keep_quiet_months_beside_a_flood(spark):
    # Made-up volumes: a flood in the second month, then a collapse to one event a day, and one wrong clock.
    volume = {d: 10 if d < 31 else 2000 if d < 60 else 1 for d in range(100)} | {5000: 1}
    df = (spark.createDataFrame(list(volume.items()), "day int, n int")
               .select(F.explode(F.sequence(F.lit(1), "n")), F.lit("web.pages").alias("source_relation"),
                       F.timestamp_add("DAY", "day", F.lit(BASE)).alias("derived_tstamp")))
    rows = analytics.detect_volume_anomalies(df).orderBy("event_date").collect()
    assert [r.events for r in rows] == list(volume.values())
    assert rows[31].is_anomaly and rows[60].is_anomaly and not rows[-1].is_anomaly
