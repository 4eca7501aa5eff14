"""Physical-plan checks of the final stage."""

import re

from pyspark.sql import functions as F

from eventfold import jobs
from eventfold.plans.migrate import final_stage
from eventfold.sources.sinks import new_events_only


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_final_stage_shuffles_events_once_and_runs_no_python(spark, sf0001):
    base, _, inputs = jobs.canonical_build(spark, sf0001)
    plan = _plan(final_stage(spark, base, inputs.rules, inputs.spec, inputs.relations))
    assert len(re.findall(r"Exchange hashpartitioning\(event_id", plan)) == 1
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_reports_run_no_python(spark, sf0001):
    for job in (jobs.report_acceptance, jobs.report_alias_usage, jobs.sessionize_events):
        plan = _plan(job(spark, sf0001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_a_large_increment_is_merged_with_the_stored_ids(spark):
    new, stored = (spark.range(n).select(F.col("id").cast("string").alias("event_id")) for n in (9, 5))
    added = new_events_only(new, stored, 150_000)
    assert "SortMergeJoin" in _plan(added) and "Broadcast" not in _plan(added)
    assert sorted(r.event_id for r in added.collect()) == ["5", "6", "7", "8"]


def test_the_context_status_report_sorts_labels_and_not_contexts(spark, sf0001):
    plan = _plan(jobs.report_context_status(spark, sf0001))
    dealt = plan[plan.index("Exchange rangepartitioning"):].splitlines()[1]
    assert "ui_status" in dealt and "Has UI Context" in dealt
