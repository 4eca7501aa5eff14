"""Comparing builds and rebuilding days shuffle only the rows that they concern.  All event rows are made up."""

from datetime import datetime, timedelta

import pytest

from eventfold.operators.compare import compare_builds
from eventfold.plans.migrate import rows_of_days


@pytest.fixture
def nothing_broadcast_by_size(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffled_by(df, key):
    """What lies below each exchange on ``key`` in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split(f"Exchange hashpartitioning({key}")[1:]


def test_only_rows_that_may_differ_are_shuffled_by_a_comparison(spark, nothing_broadcast_by_size):
    rows = [(str(i), i, "a") for i in range(500)] + [(None, 1, "a")]
    old = spark.createDataFrame([*rows, ("gone", 1, "a")], "event_id string, n int, name string")
    edited = [("7", 7, "b"), ("8", None, None), *[r for r in rows if r[0] not in ("7", "8", None)], (None, 2, "a"), ("new", 1, "a")]
    diff = compare_builds(old, spark.createDataFrame(edited, old.schema))
    sides = shuffled_by(diff, "coalesce(")
    assert len(sides) == 2 and all("getbit" in side for side in sides)
    assert {(r[0], r[1], tuple(r[2])) for r in diff.collect()} == {
        ("7", "changed", ("name",)), ("8", "changed", ("n", "name")), (None, "changed", ("n",)),
        ("gone", "removed", ()), ("new", "added", ())}


def test_rows_of_other_days_are_not_shuffled_by_a_rebuild(spark, nothing_broadcast_by_size):
    start = datetime(2024, 3, 1, 12)
    rows = [(str(i), start + timedelta(days=i), i) for i in range(100)]
    rows += [("3", start + timedelta(days=50), 100), (None, start + timedelta(days=3), 101), (None, None, 102)]
    base = spark.createDataFrame(rows, "event_id string, derived_tstamp timestamp, row int")
    found = rows_of_days(spark, base, ["2024-03-04", "2024-03-05"])
    assert sorted(r["row"] for r in found.collect()) == [3, 4, 100, 101, 102]
    assert "getbit" in shuffled_by(found, "event_id")[0]
