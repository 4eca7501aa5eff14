"""Erasure of users from a canonical event table.

A user's rows go, and so do the anonymous rows of devices that nobody else used, which
were made before logging in.  Anonymous rows stay on a device with another user, or with none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.operators.keyfilter import FILTERED_ROWS, key_filter, key_hash, split_by_filter


def _same_user(user_id: Column) -> Column:
    """User ids that differ in case or in spaces at their ends belong to one user."""
    return F.lower(F.trim(user_id))


def erasure_reasons(events: DataFrame, user_ids: DataFrame, filtered_rows: int = FILTERED_ROWS) -> DataFrame:
    """``events`` with a column ``reason``: 'user', 'device' or, for rows that stay, NULL.

    ``user_ids`` has one column, the ids to erase; nulls and repeats don't matter.
    Users and devices to erase form one list, which the events are joined with once.
    From ``filtered_rows`` events on, only those that it may concern are; the others stay
    where they lie.
    """
    asked = (user_ids.select(F.concat(F.lit("u:"), _same_user(F.col(f"`{user_ids.columns[0]}`"))).alias("_who"))
                     .dropna().distinct())
    user = F.concat(F.lit("u:"), _same_user(F.col("user_id")))
    device = F.concat(F.lit("d:"), F.col("domain_userid"))
    used = events.select(device.alias("_device"), user.alias("_user")).dropna().distinct()
    devices = (used.join(asked, F.col("_user") == F.col("_who"), "left").groupBy("_device")
                   .agg(F.bool_and(F.col("_who").isNotNull()).alias("_all")).where("_all"))
    erased = (asked.withColumn("reason", F.lit("user"))
                   .unionByName(devices.select(F.col("_device").alias("_who"), F.lit("device").alias("reason"))))
    # rows without user and device match nothing; their event ids spread them over all tasks
    keyed = events.withColumn("_key", F.coalesce(user, device, F.concat(F.lit("e:"), F.col("event_id"))))

    def joined(rows: DataFrame) -> DataFrame:
        return rows.join(erased, F.col("_key") == F.col("_who"), "left").select(*events.columns, "reason")

    if events.count() < filtered_rows:
        return joined(keyed)
    maybe, others = split_by_filter(keyed, F.col("_key"), key_filter(erased.select(key_hash(F.col("_who")))))
    return joined(maybe).unionByName(others.select(*events.columns, F.lit(None).cast("string").alias("reason")))


def erase_users(events: DataFrame, user_ids: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``events`` without the users' rows; returns the remaining rows and a log of the erased ones.

    The log has ``event_id``, ``source_relation`` and ``reason``.  Both are written in
    one pass, and nothing else of an erased row is.
    """
    found = erasure_reasons(events, user_ids)
    stays = F.col("reason").isNull()
    kept = [F.col(c) if c in ("event_id", "source_relation") else F.when(stays, F.col(c)).alias(c) for c in events.columns]
    rows = found.select(*kept, "reason", (~stays).alias("erased"))
    rows.write.mode("overwrite").partitionBy("erased").parquet(path)
    stored = events.sparkSession.read.schema(rows.schema).parquet(path)
    return (stored.where("not erased").select(*events.columns),
            stored.where("erased").select("event_id", "source_relation", "reason"))
