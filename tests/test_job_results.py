"""Results of jobs that restrict, publish or profile a migration."""

from pyspark.sql import functions as F

from eventfold import jobs


def test_time_range_is_cut_before_copies_are_dropped(spark, sf0001):
    got = jobs.migrate_time_range(spark, sf0001, "2024-01-01", "2024-03-01")
    inside = F.col("derived_tstamp").between(F.lit("2024-01-01").cast("timestamp"), F.lit("2024-02-29 23:59:59.999999").cast("timestamp"))
    want = jobs.canonical_build(spark, sf0001)[0].where(inside).select("event_id").distinct()
    ids = got.select("event_id")
    assert not want.isEmpty() and ids.exceptAll(want).isEmpty() and want.exceptAll(ids).isEmpty()
    assert got.where(~inside | F.col("derived_tstamp").isNull()).isEmpty()


def test_development_sample_is_small_and_repeatable(spark, sf0001):
    first, second = (jobs.migrate_dev_sample(spark, sf0001, n=20).select("source_relation", "event_id") for _ in range(2))
    assert first.exceptAll(second).isEmpty() and first.count() == second.count() > 20
    assert first.groupBy("source_relation").count().where("count > 20").isEmpty()


def test_published_view_shows_the_canonical_table(spark, sf0001):
    jobs.publish_events_view(spark, sf0001, "events_for_test")
    events, view = jobs.canonical_events(spark, sf0001), spark.table("events_for_test")
    assert view.schema == events.schema
    assert view.select("event_id").exceptAll(events.select("event_id")).isEmpty() and view.count() == events.count()


def test_source_profile(spark, sf0001):
    found = {(r["source_relation"], r["column_name"]): r for r in jobs.profile_source_schemas(spark, sf0001).collect()}
    table = spark.read.parquet(f"{sf0001}/web_pages.parquet").toPandas()
    mine = {column: r for (relation, column), r in found.items() if relation == "web.pages"}
    assert {c: (r["rows"], r["non_null_rows"]) for c, r in mine.items()} == {
        c: (len(table), int(table[c].notna().sum())) for c in table.columns}
    assert mine["context_campaign_name"]["mapped_targets"] == ["mkt_campaign", "mkt_name"]
