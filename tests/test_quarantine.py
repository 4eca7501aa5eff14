"""Base rows unfit for loading are set aside with their reasons."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from eventfold import jobs
from eventfold.operators.normalize import normalize_source
from eventfold.plans.migrate import base_stage, build_checked_base, build_final_table, load_inputs

WHEN = datetime(2024, 1, 5, 10, tzinfo=timezone.utc)


def test_reasons(spark, sf0001):
    # made-up rows
    rows = spark.createDataFrame([
        ("ok", WHEN, WHEN, "2024-01-05T10:00:00Z", "1080.0", ""),
        (None, WHEN, WHEN, "not-a-date", "1080", "u"),
        ("a", None, None, None, "", None),
        ("b", WHEN, WHEN, None, None, None),
        ("c", WHEN, WHEN, "0", "n/a", "u")],
        "id string, received_at timestamp, `timestamp` timestamp, sent_at string, screen_width string, user_testing string")
    spec = load_inputs(spark, sf0001).spec
    found = normalize_source(rows, "android.app_error", spec, problems=True)
    assert [r["reasons"] for r in found.select("reasons").collect()] == [
        [], ["dvce_sent_tstamp", "event_id"], ["collector_tstamp", "derived_tstamp", "dvce_screenwidth"], [],
        ["dvce_screenwidth", "dvce_sent_tstamp"]]


def test_both_tables_together_are_the_base_table(spark, sf001, tmp_path):
    inputs = load_inputs(spark, sf001)
    sound, aside = build_checked_base(spark, inputs, str(tmp_path / "base"))
    base = base_stage(spark, inputs)
    text = [F.to_json(c).alias(c) if c.endswith("_data") else F.col(c) for c in base.columns]
    both = sound.select(*text).unionByName(aside.select(*text))
    assert both.exceptAll(base.select(*text)).isEmpty() and both.count() == base.count()
    assert not aside.isEmpty() and aside.where(F.size("reasons") == 0).isEmpty()
    assert aside.count() == jobs.quarantine_bad_rows(spark, sf001).count()
    events = build_final_table(spark, str(tmp_path / "base/sound=true"), inputs.rules, inputs.spec,
                               str(tmp_path / "events"), inputs.relations)
    assert events.count() == sound.select("event_id").distinct().count()


def test_a_base_without_bad_rows(spark, sf001, tmp_path):
    inputs = load_inputs(spark, sf001, include=["server"])
    source = {"server.identifies": spark.read.parquet(inputs.sources[0].path).limit(0)}
    source["server.identifies"].write.parquet(str(tmp_path / "server_identifies.parquet"))
    for name in ("event_rules", "static_context_rules", "conditional_context_rules", "column_aliases", "migration_settings"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    sound, aside = build_checked_base(spark, load_inputs(spark, str(tmp_path), include=["server"]), str(tmp_path / "base"))
    assert sound.isEmpty() and aside.isEmpty()
