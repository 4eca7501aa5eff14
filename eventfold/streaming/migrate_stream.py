"""Continuous migration with Structured Streaming.

Source tables land as Parquet files in one folder per table.  Each folder is
read as a file stream with the table's own schema; rule and configuration
tables are static and joined by broadcast.

``stream_migrate_events``
    Normalises and ranks every arriving row exactly as the batch migration
    does.  Of each micro-batch, the best row per event id is kept if it ranks
    better than the stored one, and appended to the canonical table with its
    rank.  Stored rows are never rewritten: a replaced one is listed by id and
    batch, and :func:`canonical_table` leaves it out.  The list is written
    before its replacement, so no event is ever present twice.  So a batch's cost grows
    with its own rows; of the stored ones, it reads ids, ranks and groups only, and only
    rows whose id occurs again are shuffled.  A change log of (group, count) records, negative for
    replaced events, is the input of the incremental classification report.
    A micro-batch sees only what earlier ones stored, so that replaying it after a
    stop writes the same rows again, and restarts neither lose nor repeat
    events.

``stream_source_counts``
    Landed rows and NULL ids per (relation, UTC receipt day) as a
    complete-mode aggregate, and exact distinct ids through a streaming
    de-duplication on (relation, day, id) appended to a file sink.

``stream_classification_counts``
    Sums the change log per (relation, original name, event type).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfold.operators.contexts import FIRST_RULE
from eventfold.operators.dedupe import dedupe_ranked, rank_key
from eventfold.operators.keyfilter import key_filter, key_hash, repeated_keys, split_by_filter
from eventfold.operators.normalize import build_base
from eventfold.plans.migrate import MigrationInputs, project_canonical, stored_plan
from eventfold.sources.sinks import utc_date, write_table

GROUP_COLUMNS = ["source_relation", "original_event_name", "event"]
CHANGE_SCHEMA = ("source_relation string, original_event_name string, event string, delta long, "
                 "batch_id long")
# What a micro-batch reads of the stored events, and the list of replaced ones.
STORED_SCHEMA = ("event_id string, rank_key struct<relation_rank: int, no_collector_time: boolean, "
                 "collector_tstamp: timestamp, row_hash: long>, source_relation string, "
                 "original_event_name string, event string, batch_id long")
REPLACED_SCHEMA = ("event_id string, stored_in long, source_relation string, original_event_name string, "
                   "event string, batch_id long")


@dataclass(frozen=True)
class Landing:
    """Where one source table's files land, and the table's schema."""

    relation: str
    path: str
    schema: T.StructType


def _stream(spark: SparkSession, landing: Landing, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(landing.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(landing.path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has been committed."""
    return _exists(spark, f"{path}/_SUCCESS")


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created during the current micro-batch."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# ---- canonical table upsert ------------------------------------------------
class CanonicalUpsert:
    """foreachBatch sink: append the events that are new or rank better than the stored ones."""

    def __init__(self, spark: SparkSession, inputs: MigrationInputs, plan: DataFrame, out_dir: str,
                 mode: str = FIRST_RULE):
        self.spark, self.inputs, self.plan = spark, inputs, plan
        self.out_dir, self.mode = out_dir, mode

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, out = self.spark, self.out_dir
        stage = f"{out}/staging/{uuid.uuid4().hex}"
        ranks = self.plan.select("source_relation", "relation_rank")
        arrived = write_table(batch, f"{stage}/arrived").join(ranks, "source_relation", "left")
        stored = self._stored_before(batch_id)
        ids = arrived.select("event_id").unionByName(stored.select("event_id"))
        repeated = write_table(repeated_keys(ids, "event_id"), f"{stage}/repeated-ids")
        several, single = split_by_filter(arrived, F.col("event_id"), repeated)
        rivals, _ = split_by_filter(stored, F.col("event_id"), repeated)
        # replaced copies are still among the rivals, but the current one ranks best
        rivals = rivals.groupBy(F.col("event_id").alias("_id")).agg(
            F.min(F.struct("rank_key", "batch_id", *GROUP_COLUMNS)).alias("_rival"))
        best = dedupe_ranked(several)
        best = best.withColumn("rank_key", rank_key(best))
        met = best.join(rivals.hint("merge"), F.col("event_id").eqNullSafe(F.col("_id")), "left")
        better = write_table(met.where(F.col("_rival").isNull() | (F.col("rank_key") < F.col("_rival.rank_key"))),
                             f"{stage}/better")

        replaced = write_table(
            better.where(F.col("_rival").isNotNull()).select(
                "event_id", F.col("_rival.batch_id").alias("stored_in"), *[f"_rival.{c}" for c in GROUP_COLUMNS]),
            f"{out}/replaced/batch_id={batch_id}")
        rows = better.drop("_id", "_rival").unionByName(single.withColumn("rank_key", rank_key(single)))
        enriched = rows.drop("relation_rank").join(self.plan.drop("relation_rank"), "source_relation", "left")
        added = write_table(project_canonical(enriched, self.inputs.spec, self.mode, ("rank_key",)),
                            f"{out}/events/batch_id={batch_id}")

        change_path = f"{out}/changes/batch_id={batch_id}"
        if not _complete(spark, change_path):
            signed = added.select(*GROUP_COLUMNS, F.lit(1).alias("delta")).unionByName(
                replaced.select(*GROUP_COLUMNS, F.lit(-1).alias("delta")))
            write_table(signed.groupBy(*GROUP_COLUMNS).agg(F.sum("delta").alias("delta")), change_path)
        _remove_own(spark, stage)

    def _stored_before(self, batch_id: int) -> DataFrame:
        """Id, rank and group of all events that earlier micro-batches stored."""
        path = f"{self.out_dir}/events"
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return self.spark.read.schema(STORED_SCHEMA).parquet(path).where(F.col("batch_id") < batch_id)


def stream_migrate_events(spark: SparkSession, inputs: MigrationInputs, landings: list[Landing],
                          out_dir: str, *, max_files: int | None = None, mode: str = FIRST_RULE) -> DataFrame:
    """Run the streaming migration over everything landed so far; return the canonical table."""
    frames = {lnd.relation: _stream(spark, lnd, max_files) for lnd in landings}
    base = build_base(frames, inputs.spec)
    plan = stored_plan(spark, base, inputs.rules, inputs.spec, inputs.relations)
    query = (base.writeStream.foreachBatch(CanonicalUpsert(spark, inputs, plan, out_dir, mode))
                 .option("checkpointLocation", f"{out_dir}/checkpoints/migrate")
                 .trigger(availableNow=True).start())
    _run(query)
    return canonical_table(spark, out_dir, inputs)


def canonical_table(spark: SparkSession, out_dir: str, inputs: MigrationInputs) -> DataFrame:
    """The streamed canonical table in canonical column order, without replaced events."""
    events = spark.read.parquet(f"{out_dir}/events")
    replaced = spark.read.schema(REPLACED_SCHEMA).parquet(f"{out_dir}/replaced").select(
        F.col("event_id").alias("_id"), "stored_in")
    listed, others = split_by_filter(events, F.col("event_id"), key_filter(replaced.select(key_hash(F.col("_id")))))
    gone = F.col("event_id").eqNullSafe(F.col("_id")) & (F.col("batch_id") == F.col("stored_in"))
    return listed.join(replaced, gone, "left_anti").unionByName(others).select(*inputs.spec.final_columns)


def stream_classification_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Classification counts maintained from the migration's change log."""
    changes = spark.readStream.schema(CHANGE_SCHEMA).parquet(f"{out_dir}/changes")
    counts = changes.groupBy(*GROUP_COLUMNS).agg(F.sum("delta").cast("bigint").alias("event_count"))
    target = f"{out_dir}/classification"

    def overwrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (counts.writeStream.outputMode("complete").foreachBatch(overwrite)
                   .option("checkpointLocation", f"{out_dir}/checkpoints/classification")
                   .trigger(availableNow=True).start())
    _run(query)
    return spark.read.parquet(target).where(F.col("event_count") > 0)


# ---- landed-row counts -------------------------------------------------------
def stream_source_counts(spark: SparkSession, landings: list[Landing], out_dir: str, *,
                         max_files: int | None = None) -> DataFrame:
    """Rows, exact distinct ids and NULL ids landed per (relation, UTC receipt day)."""
    parts = [_stream(spark, lnd, max_files).select(
        F.lit(lnd.relation).alias("source_relation"),
        utc_date(F.col("received_at")).alias("received_date"),
        F.col("id").cast("string").alias("id")) for lnd in landings]
    landed = parts[0]
    for p in parts[1:]:
        landed = landed.unionByName(p)
    rows_path, ids_path = f"{out_dir}/rows", f"{out_dir}/ids"

    def overwrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(rows_path)

    totals = landed.groupBy("source_relation", "received_date").agg(
        F.count(F.lit(1)).alias("rows_landed"), F.count_if(F.col("id").isNull()).alias("null_ids"))
    q_rows = (totals.writeStream.outputMode("complete").foreachBatch(overwrite)
                    .option("checkpointLocation", f"{out_dir}/checkpoints/rows")
                    .trigger(availableNow=True).start())
    first_ids = landed.where(F.col("id").isNotNull()).dropDuplicates(["source_relation", "received_date", "id"])
    q_ids = (first_ids.writeStream.outputMode("append").format("parquet").option("path", ids_path)
                      .option("checkpointLocation", f"{out_dir}/checkpoints/ids")
                      .trigger(availableNow=True).start())
    _run(q_rows)
    _run(q_ids)
    return source_counts(spark, out_dir)


def source_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-day counts from the two streaming sinks."""
    rows = spark.read.parquet(f"{out_dir}/rows")
    ids = spark.read.parquet(f"{out_dir}/ids").groupBy("source_relation", "received_date").agg(
        F.count(F.lit(1)).alias("distinct_ids"))
    joined = rows.join(ids, ["source_relation", "received_date"], "left")
    return joined.select("source_relation", "received_date", "rows_landed",
                         F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
                         "null_ids")
