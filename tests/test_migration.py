"""End-to-end migration on small hand-built source rows with the shipped rules.

All event rows below are made up for the tests.
"""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from eventfold.operators.contexts import GENERAL
from eventfold.operators.dedupe import KEEP
from eventfold.plans.migrate import load_inputs, migrate

TS = "timestamp"
COMMON = "id string, anonymous_id string, received_at timestamp, sent_at timestamp, original_timestamp timestamp, `timestamp` timestamp, uuid_ts timestamp"


def _frame(spark, schema, rows):
    return spark.createDataFrame(rows, f"{COMMON}, {schema}")


def _t(text):
    from datetime import datetime, timezone
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _common(i, rec="2024-01-05T10:00:00", ts="2024-01-05T09:59:00"):
    return (i, "anon-1", _t(rec), _t(ts), _t(ts), _t(ts), _t(rec))


@pytest.fixture(scope="module")
def sources(spark):
    pages = _frame(spark, "user_id string, title string, name string, resource_id bigint, context_campaign_source string, context_campaign_utm_source string", [
        _common("p1") + ("u1", "Page 3 | Brightfield", "Home", 3, None, "ads"),
        _common("p2") + ("u1", None, "Home", 4, "", "ads"),
        _common("p3") + ("u1", "Only title", "Home", None, None, None),
        _common(None) + ("u1", "x", "Home", None, None, None),
    ])
    tracks = _frame(spark, "event string, event_text string", [
        _common("c1", rec="2024-01-05T11:00:00") + ("cta_click", "CTA Click"),
        _common("e1", rec="2024-01-05T11:00:00") + ("email_submit", "Email Submit"),
        _common("t1") + ("audio_play", "Audio Play"),
        _common(None) + ("audio_play", "Audio Play"),
    ])
    cta = _frame(spark, "event string, event_text string, podcast string, resource_id string, book_name string", [
        _common("c1") + ("cta_click", "CTA Click", "Field Notes", "r-120", "  "),
        _common("c2") + ("cta_click", " CTA Click", "Night Shift", None, None),
        _common("c2", rec="2024-01-06T10:00:00") + ("cta_click", " CTA Click", "Night Shift", None, None),
    ])
    email = _frame(spark, "event string, event_text string, mailing_list string", [
        _common("e1") + ("email_submit", "Email Submit", "weekly-digest"),
    ])
    ios = _frame(spark, "userid string, name string, context_os_name string, context_app_build int, context_screen_width int, context_app_name string", [
        _common("I1") + ("u2", "Feed", "iOS", 431, 390, "Brightfield Beta"),
        _common(None) + ("u2", "Feed", None, None, None, None),
    ])
    android = _frame(spark, "user_testing string, event string, context_app_name string, context_app_build string, screen_width string", [
        _common("a1") + ("u3", "app_error", "droid", "322", "1080.0"),
        _common("a2") + ("u3", "app_error", None, "", "n/a"),
    ])
    server = _frame(spark, "user_id string, plan string", [_common("s1") + ("u3", "pro")])
    return {"web.pages": pages, "web.tracks": tracks, "web.cta_click": cta, "web.email_submit": email,
            "ios.screens": ios, "android.app_error": android, "server.identifies": server}


def _run(spark, root, sources, **kw):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inputs = load_inputs(spark, root)
    return migrate(spark, inputs, f"{out}/base", f"{out}/events", source_frames=sources, **kw)


@pytest.fixture(scope="module")
def events(spark, sf0001, sources):
    return {(r.event_id): r for r in _run(spark, sf0001, sources).collect()}


def _data(ctx):
    return json.loads(ctx[0]["data"].toJson()) if ctx else None


def test_output_columns(spark, sf0001, sources):
    ev = _run(spark, sf0001, sources)
    assert len(ev.columns) == 37 and ev.columns[0] == "event_id" and ev.columns[-1] == "source_relation"
    assert ev.columns[33:36] == ["contexts_com_brightfield_ui_element_1", "contexts_com_brightfield_email_list_1",
                                 "contexts_com_brightfield_resource_1"]


def test_one_row_per_id_and_null_ids_collapse(events):
    assert len(events) == len({k for k in events})
    ids = sorted(k for k in events if k is not None)
    assert ids == ["I1", "a1", "a2", "c1", "c2", "e1", "p1", "p2", "p3", "s1", "t1"]
    assert None in events


def test_cta_copy_beats_tracks_but_tracks_beats_email(events):
    assert events["c1"].source_relation == "web.cta_click"
    assert events["c1"].event_name == "button_click" and events["c1"].original_event_name == "CTA Click"
    assert events["c1"].event == "unstruct" and events["c1"].app_id == "brightfield-web"
    assert events["e1"].source_relation == "web.tracks"


def test_redelivery_loses_to_first_delivery(events):
    assert str(events["c2"].collector_tstamp).startswith("2024-01-05")


def test_null_ids_pick_best_relation(events):
    assert events[None].source_relation == "ios.screens"


def test_conditions_first_rule_mode(events):
    assert _data(events["c1"].contexts_com_brightfield_ui_element_1) == [{"name": "field-notes-menu"}]
    # rule 2 never fires in the first-rule evaluation: the static payload is used
    assert _data(events["c2"].contexts_com_brightfield_ui_element_1) == [{"action": "click", "name": "hero-cta"}]
    assert _data(events["I1"].contexts_com_brightfield_ui_element_1) == [{"name": "no-series"}]


def test_conditions_general_mode(spark, sf0001, sources):
    ev = {r.event_id: r for r in _run(spark, sf0001, sources, mode=GENERAL).collect()}
    assert _data(ev["c2"].contexts_com_brightfield_ui_element_1) == [{"name": "night-shift-menu"}]


def test_keep_null_ids(spark, sf0001, sources):
    ev = _run(spark, sf0001, sources, null_ids=KEEP)
    assert ev.where(F.col("event_id").isNull()).count() == 3
    assert ev.where(F.col("event_id").isNotNull()).count() == 11


def test_standard_contexts_and_app_ids(events):
    ios = events["I1"]
    assert ios.app_id == "brightfield-ios" and ios.event_name == "screen_view" and ios.event == "unstruct"
    assert _data(ios.contexts_com_snowplowanalytics_mobile_context_1) == {"osType": "iOS"}
    assert _data(ios.contexts_com_snowplowanalytics_mobile_application_1) == {"build": 431}
    assert ios.dvce_screenwidth == 390
    a1 = events["a1"]
    assert a1.app_id == "droid" and a1.event_name == "app_error" and a1.dvce_screenwidth == 1080
    assert _data(a1.contexts_com_snowplowanalytics_mobile_application_1) == {"build": "322"}
    assert events["a2"].dvce_screenwidth is None and events["a2"].app_id == "unknown"
    assert events["s1"].app_id == "unknown" and events["s1"].event_name is None
    assert events["s1"].contexts_com_brightfield_resource_1 == []
    assert events["p1"].event == "page_view" and events["p1"].original_event_name == "Home"


def test_resource_context(events):
    assert _data(events["p1"].contexts_com_brightfield_resource_1) == {"resource_id": 3, "resource_title": "Page 3"}
    assert events["p1"].page_title == "Page 3 | Brightfield"
    assert _data(events["p2"].contexts_com_brightfield_resource_1) == {"resource_id": 4, "resource_title": ""}
    assert events["p3"].contexts_com_brightfield_resource_1 == []
    assert _data(events["c1"].contexts_com_brightfield_resource_1) == {"resource_id": "r-120", "resource_title": ""}
    assert _data(events["t1"].contexts_com_brightfield_resource_1) == {
        "resource_id": "all-tracks", "resource_title": "Catalogue | Brightfield"}


def test_first_alias_wins_and_empty_text_is_a_value(events):
    assert events["p1"].mkt_source == "ads"
    assert events["p2"].mkt_source == ""


def test_result_does_not_depend_on_partitioning(spark, sf0001, sources):
    a = _run(spark, sf0001, sources)
    shuffled = {k: v.repartition(5).sortWithinPartitions(F.rand(3)) for k, v in sources.items()}
    b = _run(spark, sf0001, shuffled)
    cols = [F.to_json(c).alias(c) if c.startswith("contexts_") else F.col(c) for c in a.columns]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_base_keeps_every_row(spark, sf0001, sources):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inputs = load_inputs(spark, sf0001)
    migrate(spark, inputs, f"{out}/base", f"{out}/events", source_frames=sources)
    base = spark.read.parquet(f"{out}/base")
    assert base.count() == sum(df.count() for df in sources.values())
    assert len(base.columns) == 39


def test_selection_limits_relations_and_reruns_are_stable(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inputs = load_inputs(spark, sf0001, include=["WEB"], exclude=["web"])
    first = migrate(spark, inputs, f"{out}/base", f"{out}/events")
    rels = {r.source_relation for r in first.select("source_relation").distinct().collect()}
    assert rels <= {"web.pages", "web.tracks", "web.cta_click", "web.email_submit"}
    assert first.count() == first.select("event_id").distinct().count()
    cols = [F.to_json(c).alias(c) if c.startswith("contexts_") else F.col(c) for c in first.columns]
    snapshot = first.select(*cols).collect()
    second = migrate(spark, inputs, f"{out}/base", f"{out}/events")
    assert sorted(map(repr, second.select(*cols).collect())) == sorted(map(repr, snapshot))


def test_every_context_column_is_an_array_of_at_most_one(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ev = migrate(spark, load_inputs(spark, sf0001), f"{out}/base", f"{out}/events")
    for c in [c for c in ev.columns if c.startswith("contexts_")]:
        assert ev.where(F.col(c).isNull() | (F.size(c) > 1)).count() == 0


def test_payload_shapes_flag_an_object_shaped_rule(spark, sf0001, sources):
    import dataclasses

    from eventfold.operators.reports import report_payload_shapes
    from eventfold.sources.catalog import RuleTables

    inputs = load_inputs(spark, sf0001)
    # Made-up edit: the iOS email-list rule payload becomes a bare object instead of an array.
    static = inputs.rules.static_rules.withColumn(
        "context_data",
        F.when((F.lower("table_schema") == "ios") & (F.lower("table_name") == "screens")
               & (F.col("context_type") == "email_list"), F.lit('{"id": 20, "name": "App Updates"}'))
         .otherwise(F.col("context_data")))
    rules = RuleTables(inputs.rules.event_rules, static, inputs.rules.conditional_rules)
    inputs = dataclasses.replace(inputs, rules=rules)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = migrate(spark, inputs, f"{out}/base", f"{out}/events", source_frames=sources)
    got = {(r.source_relation, r.context_type): (r.payload_shape, r.events, r.distinct_payloads, r.expected_shape)
           for r in report_payload_shapes(events, inputs.spec).collect()}
    # I1 and the collapsed NULL-id row (also from ios.screens) carry the same payload.
    assert got[("ios.screens", "email_list")] == ("object", 2, 1, False)
    assert all(v[3] for k, v in got.items() if k != ("ios.screens", "email_list"))
    assert ("web.cta_click", "ui_element") in got
