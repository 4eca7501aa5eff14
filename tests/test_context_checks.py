"""Contexts are checked against their schemas' fields.  The payloads are made up."""

from pyspark.sql import functions as F

from eventfold import jobs
from eventfold.config import CONTEXT_ARRAY_TYPE
from eventfold.operators.context_checks import validate_contexts
from eventfold.plans.migrate import load_inputs


def problems(spark, spec, context, payloads):
    rows = spark.createDataFrame([("web.pages", p) for p in payloads], "source_relation string, payload string")
    item = F.array(F.struct(F.lit("uri").alias("schema"), F.parse_json("payload").alias("data")))
    columns = [F.when(F.lit(c == context) & (F.col("payload") != "none"), item).otherwise(F.array().cast(CONTEXT_ARRAY_TYPE))
                .alias(spec.context_column(c)) for c in spec.output_contexts]
    found = validate_contexts(rows.select("source_relation", *columns), spec).collect()
    assert all(r["source_relation"] == "web.pages" and r["context"] == context for r in found)
    return {(r["field"], r["problem"]): r["events"] for r in found}


def test_problems_of_each_kind(spark, sf0001):
    spec = load_inputs(spark, sf0001).spec
    assert problems(spark, spec, "email_list", [
        '{"id":1,"name":""}', '[{"id":"1","name":"a"},{"id":"2","name":null}]', '[]', 'none', '[{"id":1.5,"name":3}, 7]',
        '"text"', 'null', '{}', '{"id":2,"name":"a","Name":"b"}', '[[{"id":1,"name":"a"}]]']) == {
            ("id", "type"): 2, ("name", "missing"): 2, ("name", "type"): 1, (None, "structure"): 4, ("id", "missing"): 1,
            ("Name", "unexpected"): 1}
    assert problems(spark, spec, "resource", [
        '{"resource_id":7,"resource_title":"a"}', '{"resource_id":"7","resource_title":"a"}',
        '{"resource_id":true,"resource_title":"a"}']) == {("resource_id", "type"): 1}
    assert problems(spark, spec, "ui_element", ['{"name":"a","action":null}', '{"name":"a"}']) == {}


def test_numeric_builds_of_apps_are_found(spark, sf001):
    found = {tuple(r)[:4] for r in jobs.validate_contexts(spark, sf001).collect()}
    assert ("ios.screens", "mobile_application", "build", "type") in found
