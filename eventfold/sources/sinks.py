"""Writing migrated tables: full rebuilds, views, date layout and increments.

Tables are Parquet folders.  A stage is written whole with ``overwrite`` (a
rerun after a stop rebuilds it from scratch), an increment with ``append``,
and a set of days with dynamic partition overwrite, which replaces only the
partitions present in the written rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000

# New increments up to this many rows have their ids broadcast when probing
# the existing table, so the existing table is scanned but never shuffled.
# A broadcast passes through the driver, which holds this many ids in some 10 MB.
MAX_BROADCAST_INCREMENT = 100_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(ts: Column) -> Column:
    """The timestamp truncated to midnight UTC, independent of the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC when the text carries no zone."""
    t = str(text).strip()
    if len(t) == 10:
        t += " 00:00:00"
    has_zone = t.endswith("Z") or (len(t) > 10 and ("+" in t[10:] or "-" in t[10:]))
    return F.lit(t if has_zone else t + "Z").cast("timestamp")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the stored table."""
    df.write.mode(mode).parquet(path)
    return read_table(df.sparkSession, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def publish_view(spark: SparkSession, view_name: str, path: str) -> DataFrame:
    """Point ``view_name`` at the stored table at ``path`` (create or replace).

    Re-pointing to another build changes what readers of the view see without
    copying rows; pointing back restores the previous result.
    """
    spark.read.parquet(path).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date(F.col("derived_tstamp")))


def _ordered_number(df: DataFrame, key: str) -> Column:
    """A number in the order of the key's values; text counts by its first seven bytes."""
    if isinstance(df.schema[key].dataType, T.StringType):
        first = F.rpad(F.hex(F.substring(F.encode(F.col(key), "UTF-8"), 1, 7)), 14, "0")
        return F.conv(first, 16, 10).cast("double")
    return F.col(key).cast("double")


def curve_place(df: DataFrame, keys, bits: int = 6) -> Column:
    """A row's place on a Z-shaped curve through the space of several keys.

    Each key's values fall into ``2 ** bits`` equally full ranges, whose numbers' bits
    are interleaved.  Rows close on the curve are close in every key, so a file of
    neighbours is narrow in all of them, and a filter on any key skips most files.
    """
    numbers = [_ordered_number(df, key) for key in keys]
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    bounds = df.agg(*[F.percentile_approx(n, shares, 1000).alias(f"b{i}") for i, n in enumerate(numbers)]).first()
    place = F.lit(0).cast("long")
    for k, (number, limits) in enumerate(zip(numbers, bounds)):
        limits = F.array(*map(F.lit, sorted(set(limits or [0.0]))))
        below = F.coalesce(F.size(F.filter(limits, lambda limit: limit <= number)), F.lit(0)).cast("long")
        for bit in range(bits):
            one = F.shiftright(below, bit).bitwiseAND(F.lit(1).cast("long"))
            place = place.bitwiseOR(F.shiftleft(one, bit * len(numbers) + k))
    return place


def _laid_out(df: DataFrame, keys, partitions: int | None) -> DataFrame:
    """Rows with event_date dealt to tasks by date and keys, each task's rows sorted.

    Event time and id follow the keys, so a date with one dominant relation is dealt
    to several tasks as well.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [F.col(k) for k in keys] if len(keys) < 2 else [curve_place(df, keys)]
    return (df.repartitionByRange(n, F.col("event_date").asc_nulls_first(), *by, F.col("derived_tstamp"),
                                  F.xxhash64("event_id"))
              .sortWithinPartitions("event_date", *keys))


def write_partitioned(df: DataFrame, path: str, keys=("source_relation",), partitions: int | None = None,
                      mode: str = "overwrite") -> DataFrame:
    """Write rows partitioned by ``event_date`` (UTC date of derived_tstamp), sorted by keys.

    Rows are range-partitioned on date and keys first, so each task holds a
    contiguous slice and writes few, large, sorted files.  Several keys are
    followed along a curve (:func:`curve_place`), so that each of them helps to
    skip files.  NULL dates go to their own partition.
    """
    spark = df.sparkSession
    laid = _laid_out(with_event_date(df), keys, partitions)
    writer = laid.write.mode(mode).partitionBy("event_date")
    if mode == "overwrite" and spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() != "static":
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)
    return read_table(spark, path)


def overwrite_days(df: DataFrame, path: str, keys=("source_relation",), partitions: int | None = None) -> None:
    """Replace only the ``event_date`` partitions present in ``df`` (which has event_date)."""
    (_laid_out(df, keys, partitions)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("event_date").parquet(path))


def new_events_only(new: DataFrame, existing: DataFrame, new_rows_hint: int | None = None) -> DataFrame:
    """Rows of ``new`` whose event_id is not in ``existing`` (NULL ids compare equal).

    A small increment probes the existing table with a broadcast of its ids
    (a left-semi scan of one column, no shuffle of the existing table);
    a large one is merged with the existing ids, which only the hint ensures:
    Spark takes one column of a wide table for far smaller than it is.
    """
    if new_rows_hint is not None and new_rows_hint <= MAX_BROADCAST_INCREMENT:
        new_ids = new.select(F.col("event_id").alias("_new_id")).distinct()
        seen = existing.select("event_id").join(
            F.broadcast(new_ids), F.col("event_id").eqNullSafe(F.col("_new_id")), "left_semi")
        seen = seen.select(F.col("event_id").alias("_seen_id")).distinct()
        return new.join(F.broadcast(seen), new["event_id"].eqNullSafe(seen["_seen_id"]), "left_anti")
    old_ids = existing.select(F.col("event_id").alias("_seen_id")).hint("merge")
    return new.join(old_ids, new["event_id"].eqNullSafe(old_ids["_seen_id"]), "left_anti")


def append_new_events(new: DataFrame, path: str) -> DataFrame:
    """Append the events of ``new`` that the table at ``path`` does not hold yet.

    Stored rows are never changed.  Running the same increment again, also
    after a stop, adds nothing, because every id it would add is then present.
    """
    spark = new.sparkSession
    existing = spark.read.parquet(path)
    staged_count = new.count()
    to_add = new_events_only(new, existing, staged_count)
    to_add.select(*existing.columns).write.mode("append").parquet(path)
    return read_table(spark, path)


def rebuild_days(rebuilt: DataFrame, path: str, days, keys=("source_relation",)) -> DataFrame:
    """Overwrite the partitions of ``days`` with the rows of ``rebuilt`` dated in them.

    ``rebuilt`` holds canonical events (without event_date) of a fresh build;
    partitions outside ``days`` are left as they are, and a day without rows
    becomes empty.
    """
    spark = rebuilt.sparkSession
    wanted = [F.lit(d).cast("date") for d in days]
    before = read_table(spark, path)
    stored = {r["event_date"] for r in
              before.where(F.col("event_date").isin(*wanted)).select("event_date").distinct().collect()}
    rows = with_event_date(rebuilt).where(F.col("event_date").isin(*wanted))
    filled = {r["event_date"] for r in rows.select("event_date").distinct().collect()}
    overwrite_days(rows, path, keys)
    nothing = spark.createDataFrame([], before.drop("event_date").schema)
    for day in stored - filled:
        nothing.write.mode("overwrite").parquet(f"{path}/event_date={day}")
    return read_table(spark, path)
