"""Differences between two canonical builds, per event id and column."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfold.operators.dedupe import content_hash
from eventfold.operators.keyfilter import key_filter, key_hash, split_by_filter
from eventfold.session import job_dir
from eventfold.sources.sinks import write_table


def _comparable(df: DataFrame, side: str) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.VariantType, T.ArrayType, T.StructType, T.MapType)):
            c = F.to_json(c)
        cols.append(c.alias(f"{side}{f.name}"))
    return df.select(*cols, F.lit(True).alias(f"{side}_present"))


def _differing_ids(x: DataFrame, y: DataFrame) -> DataFrame:
    """Hashes of the event ids whose rows are not all alike in both builds."""
    rows = x.select(key_hash(F.col("x_event_id")).alias("_id"), content_hash(x).alias("_content"), F.lit(0).alias("_side"))
    rows = rows.unionByName(
        y.select(key_hash(F.col("y_event_id")).alias("_id"), content_hash(y).alias("_content"), F.lit(1).alias("_side")))
    found = rows.groupBy("_id").agg(F.min("_content").alias("_low"), F.max("_content").alias("_high"),
                                    F.min("_side").alias("_first"), F.max("_side").alias("_last"))
    return found.where((F.col("_low") != F.col("_high")) | (F.col("_first") == F.col("_last"))).select("_id")


def compare_builds(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per event id that was added, removed or changed.

    Most events are alike in both builds.  Hashes of the rows tell which ids may
    differ, and only their rows are shuffled and compared (a full outer join with
    NULL ids comparing equal); nested values compare as JSON text, whose object
    keys are sorted, so key order never counts as a change.
    """
    columns = [c for c in old.columns if c in set(new.columns)]
    x, y = _comparable(old.select(*columns), "x_"), _comparable(new.select(*columns), "y_")
    spark = old.sparkSession
    differing = write_table(key_filter(_differing_ids(x, y)), job_dir(spark, "differing-ids", uuid.uuid4().hex))
    x, _ = split_by_filter(x, F.col("x_event_id"), differing)
    y, _ = split_by_filter(y, F.col("y_event_id"), differing)
    joined = x.join(y, x["x_event_id"].eqNullSafe(y["y_event_id"]), "full")
    differs = [F.when(~F.col(f"x_{c}").eqNullSafe(F.col(f"y_{c}")), F.lit(c)) for c in columns]
    change: Column = (F.when(F.col("x__present").isNull(), F.lit("added"))
                      .when(F.col("y__present").isNull(), F.lit("removed"))
                      .otherwise(F.lit("changed")))
    changed_cols = F.when(change == "changed", F.array_compact(F.array(*differs))).otherwise(
        F.array().cast("array<string>"))
    out = joined.select(F.coalesce("x_event_id", "y_event_id").alias("event_id"),
                        change.alias("change"), changed_cols.alias("changed_columns"))
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
