"""Migration together with an archive whose rows name their own relation."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from eventfold import jobs
from eventfold.plans.migrate import load_inputs, migrate
from eventfold.sources.catalog import archived_calls, read_sources


def comparable(events):
    return events.select(*[F.to_json(c).alias(c) if c.startswith("contexts_") else F.col(c) for c in events.columns])


def assert_same(one, other):
    one, other = comparable(one), comparable(other)
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return load_inputs(spark, sf0001, archive="app_calls", event_rules=("event_rules", "app_event_rules"))


@pytest.fixture(scope="module")
def events(spark, sf0001):
    return jobs.migrate_with_archive(spark, sf0001)


def test_an_empty_archive_changes_nothing(spark, sf0001, inputs, tmp_path):
    plain = load_inputs(spark, sf0001)
    empty = dataclasses.replace(plain, archive=inputs.archive.limit(0))
    assert_same(migrate(spark, empty, f"{tmp_path}/base", f"{tmp_path}/events"), jobs.migrate_events(spark, sf0001))


def test_one_table_per_relation_gives_the_same(spark, sf0001, inputs, events, tmp_path):
    tags = [r[0] for r in inputs.archive.select("source_relation").distinct().collect()]
    declared = read_sources(spark, inputs.sources)
    split = {tag: inputs.archive.where(F.col("source_relation") == tag).drop("source_relation") for tag in tags}
    both = declared.keys() & split.keys()
    for tag in both:  # the archive and a declared table can share a relation
        split[tag] = declared[tag].unionByName(split[tag], allowMissingColumns=True)
    apart = dataclasses.replace(inputs, archive=None)
    base = migrate(spark, apart, f"{tmp_path}/base", f"{tmp_path}/events", source_frames=declared | split,
                   relations=sorted(declared.keys() | split.keys()))
    assert both and len(tags) > 5
    assert_same(base, events)


def test_archived_calls_follow_the_shared_rules(events):
    screens = events.where("source_relation = 'listen_ios.screens'").select("event_name").distinct().collect()
    assert [r[0] for r in screens] == ["screen_view"]
    assert events.groupBy("event_id").count().where("count > 1").isEmpty()


def test_selection_reaches_the_archive(spark, sf0001):
    # made-up calls
    calls = spark.createDataFrame(
        [("Listen_iOS", "Screens"), ("listen_ios", "taps"), ("web", "email_submit"), (None, "x")],
        "source_schema string, source_table string")

    def tags(**chosen):
        return {r[0] for r in archived_calls(calls, **chosen).collect()}

    assert tags() == {None, "listen_ios.screens", "listen_ios.taps", "web.email_submit"}
    assert tags(include=["LISTEN_IOS"]) == {"listen_ios.screens", "listen_ios.taps"}
    assert tags(include=["listen_ios.taps", "web"], exclude=["web"]) == {"listen_ios.taps", "web.email_submit"}
    assert tags(exclude=["listen_ios.screens"]) == {None, "listen_ios.taps", "web.email_submit"}
    inputs = load_inputs(spark, sf0001, include=["listen_ios"], archive="app_calls")
    assert inputs.sources == [] and not inputs.archive.isEmpty()
    with pytest.raises(ValueError):
        load_inputs(spark, sf0001, include=["nowhere"], archive="app_calls")


def test_an_email_call_without_a_copy_keeps_its_list(spark, sf0001, events):
    lists = events.where("source_relation = 'web.email_submit'").select(
        "event_name", F.to_json("contexts_com_brightfield_email_list_1").alias("lists")).distinct().collect()
    assert lists and all(r["event_name"] == "form_submit" and '"id":11' in r["lists"] for r in lists)
