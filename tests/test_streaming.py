"""The streaming migration: what a micro-batch stores, replaces and leaves alone."""

import os

from pyspark.sql import functions as F

from eventfold import jobs
from eventfold.operators.normalize import build_base
from eventfold.plans.migrate import load_inputs, stored_plan
from eventfold.sources.catalog import read_sources
from eventfold.streaming import migrate_stream


def _json(df):
    return df.select(*[F.to_json(c).alias(c) if c.startswith("contexts_") else F.col(c) for c in df.columns])


def _same(a, b):
    a, b = _json(a), _json(b)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


def test_later_batches_leave_stored_events_and_a_replay_changes_nothing(spark, sf0001, tmp_path):
    inputs, out = load_inputs(spark, sf0001), f"{tmp_path}/out"
    frames = read_sources(spark, inputs.sources)
    # copies of an event land apart, so that some better ones come late; rows without an id land twice
    late = F.crc32(F.col("received_at").cast("string").cast("binary")) % 2 == 1
    halves = [{r: df.where(part | F.col("id").isNull()) for r, df in frames.items()} for part in (~late, late)]
    plan = stored_plan(spark, None, inputs.rules, inputs.spec, inputs.relations)
    sink = migrate_stream.CanonicalUpsert(spark, inputs, plan, out)
    sink(build_base(halves[0], inputs.spec), 0)
    first = _files(f"{out}/events")
    sink(build_base(halves[1], inputs.spec), 1)
    assert first.items() <= _files(f"{out}/events").items()

    whole = jobs.migrate_events(spark, sf0001)
    assert not spark.read.parquet(f"{out}/replaced").isEmpty()
    assert _same(migrate_stream.canonical_table(spark, out, inputs), whole)
    sink(build_base(halves[1], inputs.spec), 1)
    assert _same(migrate_stream.canonical_table(spark, out, inputs), whole)
    assert _same(migrate_stream.stream_classification_counts(spark, out), jobs.report_classification(spark, sf0001))
    changes = spark.read.parquet(f"{out}/changes")
    assert changes.count() == changes.select("batch_id", *migrate_stream.GROUP_COLUMNS).distinct().count()
