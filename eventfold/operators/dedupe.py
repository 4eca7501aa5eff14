"""Global deduplication by event id.

One base row is kept per ``event_id`` across all relations, preferring the
copy whose relation has the best event rule.  Ranking, best first:

1. the relation's precedence (``relation_rank`` of the relation plan: rule
   priority with NULL/no rule as 999999, then pattern with no rule last, then
   rule event name NULL last, then the relation tag);
2. earliest ``collector_tstamp`` (NULL last);
3. a hash of the row's content, so rows that tie on everything else are
   still picked the same way on every run and partitioning.

This is the only shuffle of event rows in the migration, which hands over only rows
whose id may occur again.  It is written as
``row_number() = 1`` over ``event_id``, which Spark plans with a partial
``WindowGroupLimit`` before the exchange: every map task already keeps one row
per id, so a hot id (all NULL ids form one group) ships at most one row per
map task instead of all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COLLAPSE = "collapse"
KEEP = "keep"


def content_hash(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """xxhash64 of every column and of whether it is NULL; variants enter as their JSON text."""
    parts = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        parts.append(F.col(f.name).isNull())  # the hash itself skips NULLs, wherever they stand
        if isinstance(f.dataType, T.VariantType):
            parts.append(F.to_json(F.col(f.name)))
        else:
            parts.append(F.col(f.name))
    return F.xxhash64(*parts)


NO_RANK = 2_147_483_647


def rank_key(df: DataFrame, added: tuple[str, ...] = ()) -> Column:
    """The dedupe precedence of a ranked row as one orderable struct (smaller wins).

    Used both as the window order of the batch dedupe and as the ``min_by``
    key of the streaming upsert, so both keep the same row.  ``added`` columns
    only decide between rows that are alike without them, so that a migration
    with further columns keeps the same rows.
    """
    last = [content_hash(df.select(*added)).alias("added_hash")] if added else []
    return F.struct(
        F.coalesce(F.col("relation_rank"), F.lit(NO_RANK)).alias("relation_rank"),
        F.col("collector_tstamp").isNull().alias("no_collector_time"),
        F.col("collector_tstamp").alias("collector_tstamp"),
        content_hash(df, exclude=("relation_rank", *added)).alias("row_hash"), *last)


def rank_order() -> list[Column]:
    return [F.col("_rank_key").asc()]


def dedupe_ranked(df: DataFrame, null_ids: str = COLLAPSE, added: tuple[str, ...] = ()) -> DataFrame:
    """Keep the best row per event id; ``df`` carries ``relation_rank``.

    ``null_ids="collapse"``: all NULL ids form one group (one row survives).
    ``null_ids="keep"``: every NULL-id row is its own group and survives; the
    group key gets a per-row id so these rows also spread over partitions.
    """
    df = df.withColumn("_rank_key", rank_key(df, added))
    keys = [F.col("event_id")]
    if null_ids == KEEP:
        df = df.withColumn("_null_row", F.when(F.col("event_id").isNull(), F.monotonically_increasing_id()))
        keys.append(F.col("_null_row"))
    elif null_ids != COLLAPSE:
        raise ValueError(f"unknown null_ids mode {null_ids!r}")
    w = Window.partitionBy(*keys).orderBy(*rank_order())
    kept = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return kept.drop("_rn", "_rank_key", "_null_row")

