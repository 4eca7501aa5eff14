"""Rows whose id occurs once are neither ranked nor shuffled by the deduplication."""

from pyspark.sql import functions as F

from eventfold import jobs
from eventfold.operators.dedupe import content_hash, dedupe_ranked
from eventfold.operators.keyfilter import key_filter, key_hash, repeated_keys, split_by_filter
from eventfold.plans.migrate import dedupe_base, ranked_base


def test_the_filter_finds_every_listed_key_and_few_others(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = key_filter(keys.where("key % 10 = 0").select(key_hash(F.col("key"))))
    maybe, surely_not = split_by_filter(keys, F.col("key"), listed)
    assert maybe.where("key % 10 = 0").count() == 2_000
    assert surely_not.count() > 17_900
    assert maybe.count() + surely_not.count() == 20_000


def test_only_repeated_ids_are_shuffled_by_the_deduplication(spark):
    rows = spark.range(1_000).select(
        F.when(F.col("id") >= 3, F.greatest(F.col("id"), F.lit(13)).cast("string")).alias("event_id"),
        F.lit(1).alias("relation_rank"), F.timestamp_seconds(F.lit(5_000) - F.col("id")).alias("collector_tstamp"),
        F.col("id").alias("row"))
    several, single = split_by_filter(rows, F.col("event_id"), repeated_keys(rows, "event_id"))
    assert (several.count(), single.count()) == (14, 986)
    kept = dedupe_base(spark, rows, filtered_rows=0)
    assert sorted(r.row for r in kept.collect()) == [2, *range(13, 1_000)]
    assert sorted(r.row for r in dedupe_base(spark, rows, "keep", filtered_rows=0).collect()) == [0, 1, 2, *range(13, 1_000)]
    plan = dedupe_base(spark, rows, filtered_rows=0)._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange hashpartitioning(event_id") == 1


def test_the_filter_does_not_change_which_rows_are_kept(spark, sf0001):
    base, _, inputs = jobs.canonical_build(spark, sf0001)
    ranked = ranked_base(spark, base, inputs.relations, inputs.rules, inputs.spec)
    kept, plain = (sorted(r[0] for r in df.select(content_hash(df)).collect())
                   for df in (dedupe_base(spark, ranked, filtered_rows=0), dedupe_ranked(ranked)))
    assert kept == plain and len(kept) < base.count()
