"""Where builds are stored, which sources they read, and values that earlier went wrong."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfold import jobs
from eventfold.functions.convert import convert_to
from eventfold.operators import reports
from eventfold.operators.analytics import detect_volume_anomalies, stitch_user_identities
from eventfold.operators.components import connected_components
from eventfold.operators.dedupe import content_hash
from eventfold.sources.catalog import declared_sources, select_sources
from eventfold.sources.sinks import rebuild_days, write_partitioned


def test_folders_with_the_same_last_name_keep_their_own_builds(spark, sf0001, tmp_path):
    roots = []
    for name in ("a", "b"):
        (tmp_path / name / "landing").mkdir(parents=True)
        for table in os.listdir(sf0001):
            os.symlink(f"{sf0001}/{table}", tmp_path / name / "landing" / table)
        roots.append(str(tmp_path / name / "landing"))
    os.unlink(f"{roots[1]}/web_pages.parquet")
    spark.read.parquet(f"{sf0001}/web_pages.parquet").limit(5).write.parquet(f"{roots[1]}/web_pages.parquet")
    first, second = (jobs.migrate_events(spark, root) for root in roots)
    counts = first.count(), second.count()
    assert counts[0] > counts[1]
    assert tuple(jobs.report_health(spark, r).first()["total_events"] for r in roots) == counts
    paths = [jobs.canonical_events_path(spark, r) for r in roots]
    assert first.inputFiles()[0].removeprefix("file://").startswith(paths[0].removeprefix("file://"))
    jobs.migrate_events(spark, roots[0], include=["ios"])
    assert jobs.canonical_events_path(spark, roots[0]) == paths[0]
    again = jobs.migrate_events(spark, roots[0])
    assert (first.count(), again.count()) == (counts[0], counts[0])
    assert jobs.canonical_events_path(spark, roots[0]) != paths[0]


def test_schemas_with_underscores_can_be_declared():
    sources = declared_sources("/in", ["web_pages", ("Listen_iOS", "screens")])
    assert [(s.relation, s.path) for s in sources] == [
        ("web.pages", "/in/web_pages.parquet"), ("listen_ios.screens", "/in/Listen_iOS_screens.parquet")]
    assert [s.relation for s in select_sources(sources, include=["listen_ios"])] == ["listen_ios.screens"]


def test_numbers_are_rounded_once(spark):
    rows = spark.createDataFrame([("2.49999999999",), ("2.5",), ("-2.5",), ("2147483647",), ("n/a",)], "x string")
    got = [r[0] for r in rows.select(convert_to(F.col("x"), T.StringType(), "int")).collect()]
    assert got == [2, 3, -3, 2147483647, None]


def test_rows_that_differ_in_where_they_are_null_differ_in_hash(spark):
    rows = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string")
    assert rows.select(content_hash(rows)).distinct().count() == 2


def test_name_variants_fold_case_fully(spark):
    events = spark.createDataFrame([("Straße",), ("STRASSE ",), ("ΟΔΟΣ",), ("οδοσ",), ("alone",)],
                                   "original_event_name string")
    found = {(r["norm"], r["variant"]) for r in reports.report_event_name_variants(events).collect()}
    assert found == {("strasse", "Straße"), ("strasse", "STRASSE "), ("οδοσ", "ΟΔΟΣ"), ("οδοσ", "οδοσ")}


def test_a_day_without_rows_in_the_new_build_becomes_empty(spark, tmp_path):
    def events(*days):
        return spark.createDataFrame([(str(i), "web.x", datetime(2024, 3, d, 12)) for i, d in enumerate(days)],
                                     "event_id string, source_relation string, derived_tstamp timestamp")
    path = f"{tmp_path}/events"
    write_partitioned(events(1, 2, 2, 3), path)
    left = rebuild_days(events(1, 1), path, ["2024-03-01", "2024-03-02"])
    assert sorted(r["event_date"] for r in left.collect()) == [date(2024, 3, 1)] * 2 + [date(2024, 3, 3)]


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(1, 2), (2, 3), (3, 1)]
    links += [(5, 5), (None, 9), (2, 1)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == ({i: 100 for i in range(100, 161)} | {i: 7 for i in range(200, 260)} | {7: 7, 1: 1, 2: 1, 3: 1})


def test_identities_join_devices_that_share_a_user(spark):
    events = spark.createDataFrame([("d1", "u2"), ("d2", "u2"), ("d2", "u1"), ("d3", None), (None, "u9"), ("d4", "u4")],
                                   "domain_userid string, user_id string")
    found = {tuple(r) for r in stitch_user_identities(spark, events).collect()}
    assert found == {("d1", "u1", 2), ("d2", "u1", 2), ("d3", None, 1), ("d4", "u4", 1)}


@pytest.mark.parametrize("extra, flagged", [([], set()), ([(2024, 2, 20)] * 300, {date(2024, 2, 20)})])
def test_stray_dates_raise_no_alarm_but_a_spike_does(spark, extra, flagged):
    days = [datetime(2024, m, d) for m in (1, 2, 3) for d in range(1, 29) for _ in range(50)]
    days += [datetime(2024, 1, d) for d in (29, 30, 31) for _ in range(50)] + [datetime(2024, 2, 29)] * 50
    days += [datetime(1973, 1, 1), datetime(2031, 1, 1)] + [datetime(*d) for d in extra]
    events = spark.createDataFrame([("web.x", d) for d in days], "source_relation string, derived_tstamp timestamp")
    rows = detect_volume_anomalies(events).where("is_anomaly").collect()
    assert {r["event_date"] for r in rows} == flagged
