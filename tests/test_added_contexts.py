"""Custom contexts that configuration alone adds to a migration.  All event rows and rules are made up."""

import dataclasses
import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventfold import jobs
from eventfold.config import CustomContext
from eventfold.plans.migrate import load_inputs, migrate
from eventfold.sources.catalog import RuleTables

WHEN = datetime(2024, 1, 5, 10, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def rows(spark, sf0001, tmp_path_factory):
    """Kept events by id, with an error and a support context and one whose rules need a field."""
    inputs = load_inputs(spark, sf0001)
    contexts = [*jobs.ADDED_CONTEXTS, CustomContext("offer", "iglu:x/offer/jsonschema/1-0-0")]
    conditional = spark.createDataFrame([
        ("web", "tracks", "offer", "event_name", "LIKE", "no such%", '{"n":1}', True, 1),
        ("web", "tracks", "offer", "EVENT_NAME", "LIKE", "Audio%", '{"n":2}', True, 2),
        ("web", "tracks", "offer", "event_name", "=", "Audio Play", '{"n":3}', True, 3)],
        "table_schema string, table_name string, context_type string, condition_field string, condition_operator string, "
        "condition_value string, context_data string, is_active boolean, rule_order int")
    static = inputs.rules.static_rules.unionByName(spark.createDataFrame([
        ("web", "tracks", "offer", '{"n":0}', True), ("android", "app_error", "error_detail", '{"rule":1}', True)],
        "table_schema string, table_name string, context_type string, context_data string, is_active boolean"))
    inputs = dataclasses.replace(inputs, spec=inputs.spec.with_contexts(contexts), rules=RuleTables(
        inputs.rules.event_rules, static, inputs.rules.conditional_rules.unionByName(conditional)))
    common = "id string, received_at timestamp, `timestamp` timestamp, event_text string"
    frames = {
        "android.app_error": spark.createDataFrame(
            [("a1", WHEN, WHEN, None, "E1", "broken"), ("a2", WHEN, WHEN, None, None, ""), ("a3", WHEN, WHEN, None, None, None)],
            common + ", ERROR_CODE string, error_message string"),
        "web.tracks": spark.createDataFrame(
            [("t1", WHEN, WHEN, "Audio Play"), ("t2", WHEN, WHEN, "Other")], common)}
    out = tmp_path_factory.mktemp("added")
    events = migrate(spark, inputs, f"{out}/base", f"{out}/events", source_frames=frames)
    assert events.columns[-4:-1] == [f"contexts_com_brightfield_{c.name}_1" for c in contexts]
    return {r["event_id"]: r for r in events.collect()}


def data(row, context):
    items = row[f"contexts_com_brightfield_{context}_1"]
    return json.loads(items[0]["data"].toJson()) if items else None


def test_a_context_with_fields_comes_from_the_columns_alone(rows):
    assert data(rows["a1"], "error_detail") == {"code": "E1", "message": "broken"}
    assert data(rows["a2"], "error_detail") == {"message": ""}
    assert data(rows["a3"], "error_detail") is None and data(rows["t1"], "error_detail") is None


def test_a_context_without_fields_takes_the_first_rule_that_holds(rows):
    assert data(rows["t1"], "offer") == {"n": 2}
    assert data(rows["t2"], "offer") == {"n": 0}
    assert data(rows["a1"], "offer") is None
    assert data(rows["a1"], "support_case") == {"queue": "mobile"} and data(rows["t1"], "support_case") is None


def test_all_other_columns_stay_as_they_are(spark, sf001):
    plain, more = jobs.migrate_events(spark, sf001), jobs.migrate_custom_contexts(spark, sf001)
    text = [F.to_json(c).alias(c) if c.startswith("contexts_") else F.col(c) for c in plain.columns]
    assert plain.select(*text).exceptAll(more.select(*text)).isEmpty() and plain.count() == more.count()


def test_a_context_has_one_definition(spark, sf0001):
    with pytest.raises(ValueError):
        load_inputs(spark, sf0001).spec.with_contexts([CustomContext("resource", "iglu:x/resource/jsonschema/1-0-0")])
