"""How events are dealt to files, and which rows a development run takes.  All event rows are made up."""

from pyspark.sql import functions as F

from eventfold.operators.normalize import build_base
from eventfold.plans.migrate import load_inputs
from eventfold.sources.sinks import write_partitioned


def events(spark, rows):
    return spark.range(rows).select(
        F.concat(F.lit("e"), "id").alias("event_id"), F.lit("web.pages").alias("source_relation"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 3600).alias("derived_tstamp"),
        (F.col("id") % 64).alias("a"), F.concat(F.lit("k"), F.lpad(F.floor(F.col("id") / 64).cast("string"), 3, "0")).alias("b"))


def test_one_dominant_relation_and_day_goes_to_several_files(spark, tmp_path):
    stored = write_partitioned(events(spark, 4000), str(tmp_path / "t"), partitions=8)
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) >= 6 and max(sizes) < 1500 and sum(sizes) == 4000


def test_several_keys_each_narrow_the_files(spark, tmp_path):
    stored = write_partitioned(events(spark, 4096), str(tmp_path / "t"), keys=("a", "b"), partitions=16)
    files = stored.groupBy(F.input_file_name()).agg(*[f(k).alias(f"{k}{f.__name__}") for k in "ab" for f in (F.min, F.max)]).collect()
    for key, value in (("a", 17), ("b", "k041")):
        reached = [f for f in files if f[f"{key}min"] <= value <= f[f"{key}max"]]
        assert len(reached) <= len(files) / 2


def test_a_development_run_takes_the_same_rows_each_time(spark, sf0001):
    inputs = load_inputs(spark, sf0001)
    ids = spark.range(500).select(F.col("id").cast("string").alias("id"))

    def taken(rows):
        base = build_base({"web.pages": rows, "web.tracks": ids.limit(3)}, inputs.spec, row_limit=20)
        return sorted(map(tuple, base.select("source_relation", "event_id").collect()))

    first = taken(ids)
    assert len(first) == 23 and first == taken(ids.repartition(7).orderBy(F.rand(1)))
