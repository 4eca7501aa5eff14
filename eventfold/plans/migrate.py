"""The two migration stages and the full rebuild.

``base_stage``  : selected raw tables -> normalised, stacked base rows.
``final_stage`` : base rows + rules -> canonical events, one row per id.

The final stage's physical plan is: scan base -> broadcast-hash-join the
relation precedence -> partial WindowGroupLimit -> one exchange on event_id
-> final WindowGroupLimit -> broadcast-hash-join the relation plan ->
project.  In large tables, rows whose id occurs once skip the part from the first
WindowGroupLimit to the last.  Rules never join per event; they are resolved per relation (see
:mod:`eventfold.operators.rules`) and written as a small table first, so Spark
knows its size when it chooses the joins.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.config import FINAL_SCALAR_COLUMNS, MigrationSpec
from eventfold.operators.contexts import FIRST_RULE, context_columns
from eventfold.operators.dedupe import COLLAPSE, dedupe_ranked
from eventfold.operators.keyfilter import FILTERED_ROWS, key_filter, key_hash, repeated_keys, split_by_filter
from eventfold.operators.normalize import build_base
from eventfold.operators.rules import relation_plan
from eventfold.session import job_dir
from eventfold.sources.catalog import (
    DEFAULT_SOURCE_TABLES,
    RuleTables,
    SourceTable,
    archived_calls,
    declared_sources,
    load_rules,
    load_spec,
    read_sources,
    select_sources,
    table_path,
)
from eventfold.sources.sinks import utc_date, write_table


@dataclass(frozen=True)
class MigrationInputs:
    """Selected sources plus the rules and configuration of one run.

    ``archive``: rows of further relations, from :func:`~eventfold.sources.catalog.archived_calls`.
    """

    sources: list[SourceTable]
    rules: RuleTables
    spec: MigrationSpec
    archive: DataFrame | None = None

    @property
    def relations(self) -> list[str] | None:
        """The relations of the sources; None if only the rows of an archive tell them all."""
        return [s.relation for s in self.sources] if self.archive is None else None


def load_inputs(spark: SparkSession, root: str, include=(), exclude=(),
                tables=DEFAULT_SOURCE_TABLES, archive: str | None = None,
                event_rules=("event_rules",)) -> MigrationInputs:
    """Declared sources under ``root`` filtered by include/exclude, rules and spec.

    ``archive`` names a table whose rows belong to relations that they name themselves.
    """
    sources = select_sources(declared_sources(root, tables), include, exclude, required=archive is None)
    calls = None
    if archive is not None:
        calls = archived_calls(spark.read.parquet(table_path(root, archive)), include, exclude)
        if not sources and calls.isEmpty():
            raise ValueError(f"no source relation selected (include={include}, exclude={exclude})")
    return MigrationInputs(sources, load_rules(spark, root, event_rules), load_spec(spark, root), calls)


def base_stage(spark: SparkSession, inputs: MigrationInputs, *, passthrough: bool = False,
               row_limit: int | None = None, time_range=None, source_frames=None) -> DataFrame:
    """Normalised, stacked base rows (lazy).  ``source_frames`` overrides the scans."""
    frames = source_frames if source_frames is not None else read_sources(spark, inputs.sources)
    return build_base(frames, inputs.spec, passthrough=passthrough, row_limit=row_limit,
                      time_range=time_range, archive=inputs.archive)


def relations_frame(spark: SparkSession, relations: list[str]) -> DataFrame:
    return spark.createDataFrame([(r,) for r in sorted(set(relations))], "source_relation string")


def stored_plan(spark: SparkSession, base: DataFrame, rules: RuleTables, spec: MigrationSpec,
                relations: list[str] | None = None, inline: DataFrame | None = None) -> DataFrame:
    """The relation plan, written once and read back, so that Spark joins it by its actual size.

    Without ``relations``, it covers those that the base rows name.
    """
    named = (relations_frame(spark, relations) if relations is not None
             else base.select("source_relation").where(F.col("source_relation").isNotNull()).distinct())
    return write_table(relation_plan(named, rules, spec, inline), job_dir(spark, "relation-plans", uuid.uuid4().hex))


def ranked_base(spark: SparkSession, base: DataFrame, relations: list[str], rules: RuleTables,
                spec: MigrationSpec) -> DataFrame:
    """Base rows with their relation's dedupe precedence (``relation_rank``)."""
    ranks = stored_plan(spark, base, rules, spec, relations).select("source_relation", "relation_rank", "rule_event")
    return base.join(ranks, "source_relation", "left")


def dedupe_base(spark: SparkSession, ranked: DataFrame, null_ids: str = COLLAPSE,
                added: tuple[str, ...] = (), filtered_rows: int = FILTERED_ROWS) -> DataFrame:
    """The best row per event id, as :func:`~eventfold.operators.dedupe.dedupe_ranked` keeps it (lazy).

    From ``filtered_rows`` rows on, only those whose id may occur again are ranked and
    shuffled.  What tells them apart is found first, from the ids alone, and stored.
    """
    if ranked.count() < filtered_rows:
        return dedupe_ranked(ranked, null_ids, added)
    repeated = write_table(repeated_keys(ranked, "event_id"), job_dir(spark, "repeated-ids", uuid.uuid4().hex))
    several, single = split_by_filter(ranked, F.col("event_id"), repeated)
    return dedupe_ranked(several, null_ids, added).unionByName(single)


def final_stage(spark: SparkSession, base: DataFrame, rules: RuleTables, spec: MigrationSpec,
                relations: list[str] | None = None, *, mode: str = FIRST_RULE,
                null_ids: str = COLLAPSE, inline: DataFrame | None = None) -> DataFrame:
    """Rename, deduplicate and attach contexts: the canonical events (lazy)."""
    enriched = kept_events(spark, base, rules, spec, relations, null_ids=null_ids, inline=inline)
    return project_canonical(enriched, spec, mode)


def kept_events(spark: SparkSession, base: DataFrame, rules: RuleTables, spec: MigrationSpec,
                relations: list[str] | None = None, *, null_ids: str = COLLAPSE,
                inline: DataFrame | None = None) -> DataFrame:
    """The rows kept by deduplication, each joined with its relation plan (lazy)."""
    plan = stored_plan(spark, base, rules, spec, relations, inline)
    ranked = base.join(plan.select("source_relation", "relation_rank"), "source_relation", "left")
    added = tuple(f"{c}_data" for c in spec.added_contexts if c in spec.context_names)
    kept = dedupe_base(spark, ranked, null_ids, added).drop("relation_rank")
    return kept.join(plan.drop("relation_rank"), "source_relation", "left")


def project_canonical(df: DataFrame, spec: MigrationSpec, mode: str = FIRST_RULE,
                      carried: tuple[str, ...] = ()) -> DataFrame:
    """The canonical columns, in order, from kept rows joined with their relation plan.

    The ``carried`` columns follow as they are.
    """
    renamed = F.coalesce(F.col("rule_event"), F.col("event_name"))
    scalars = [F.col(c) for c in FINAL_SCALAR_COLUMNS]
    # Renamed at the end: under its own name, a derived column would hide the base column from the rule tests.
    derived = {
        "app_id": F.coalesce(F.col("mapped_app_id"), F.col("app_id"), F.lit("unknown")),
        "original_event_name": F.col("event_name"),
        "event_name": renamed,
        "event": F.when(renamed.isin("page_view", "page_ping"), renamed).otherwise(F.lit("unstruct")),
    }
    contexts = context_columns(spec, mode, spec.target_names)
    columns = df.select(*scalars, *[value.alias(f"_{name}") for name, value in derived.items()], *contexts,
                        F.col("source_relation"), *carried)
    return columns.withColumnsRenamed({f"_{name}": name for name in derived})


# ---- stored stages ------------------------------------------------------
def build_base_table(spark: SparkSession, inputs: MigrationInputs, base_path: str, **kwargs) -> DataFrame:
    """Write the base table (replacing it) and return it read back."""
    return write_table(base_stage(spark, inputs, **kwargs), base_path)


def build_checked_base(spark: SparkSession, inputs: MigrationInputs, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the base table split into rows fit for loading and rows to repair, in one pass over the sources.

    Returns both, read back: the sound rows as a base table, and the others whole, with
    their ``reasons`` (see :func:`~eventfold.operators.normalize.load_problems`).  The
    final stage can run on the sound rows at ``<path>/sound=true``.
    """
    rows = build_base(read_sources(spark, inputs.sources), inputs.spec, archive=inputs.archive, problems=True)
    rows = rows.withColumn("sound", F.size("reasons") == 0)
    rows.write.mode("overwrite").partitionBy("sound").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    return (stored.where("sound").select(*inputs.spec.base_columns), stored.where("not sound").drop("sound"))


def build_final_table(spark: SparkSession, base_path: str, rules: RuleTables, spec: MigrationSpec,
                      events_path: str, relations: list[str] | None = None, **kwargs) -> DataFrame:
    """Read the stored base table, write the canonical table (replacing it), return it."""
    base = spark.read.parquet(base_path).select(*spec.base_columns)
    return write_table(final_stage(spark, base, rules, spec, relations, **kwargs), events_path)


def migrate(spark: SparkSession, inputs: MigrationInputs, base_path: str, events_path: str, *,
            passthrough: bool = False, row_limit: int | None = None, time_range=None,
            mode: str = FIRST_RULE, null_ids: str = COLLAPSE, inline: DataFrame | None = None,
            source_frames=None, relations: list[str] | None = None) -> DataFrame:
    """Full rebuild: write the base table, then the canonical table from it.

    ``source_frames`` overrides the scans, and ``relations`` names theirs if they differ.

    Both writes replace what was there, so a rerun after a stop rebuilds both
    from scratch.  Returns the canonical table read back.
    """
    write_table(base_stage(spark, inputs, passthrough=passthrough, row_limit=row_limit,
                           time_range=time_range, source_frames=source_frames), base_path)
    return build_final_table(spark, base_path, inputs.rules, inputs.spec, events_path,
                             relations=relations or inputs.relations, mode=mode, null_ids=null_ids, inline=inline)


# ---- incremental and partial rebuilds ----------------------------------------
def migrate_increment(spark: SparkSession, inputs: MigrationInputs, new_frames: dict, events_path: str,
                      staging_dir: str) -> DataFrame:
    """Migrate newly arrived source rows and append the events the table lacks.

    The increment is migrated on its own (base and final stage written under
    ``staging_dir``), then only events whose id is not yet in the table at
    ``events_path`` are appended; stored rows never change.  Rerunning the
    same increment adds nothing.
    """
    from eventfold.sources.sinks import append_new_events
    staged = migrate(spark, inputs, f"{staging_dir}/base", f"{staging_dir}/events", source_frames=new_frames)
    return append_new_events(staged, events_path)


def rows_of_days(spark: SparkSession, base: DataFrame, days) -> DataFrame:
    """All base rows of the event ids that have a row on one of ``days`` (lazy).

    A filter of these ids sets most other rows aside first, so that however many ids
    there are, the rest of the base is never shuffled to find their rows.
    """
    wanted = [F.lit(d).cast("date") for d in days]
    # stored first, so that Spark knows how few ids there are when it picks the join
    touched = write_table(base.where(utc_date(F.col("derived_tstamp")).isin(*wanted))
                              .select(F.col("event_id").alias("_touched")).distinct(),
                          job_dir(spark, "rebuilt-ids", uuid.uuid4().hex))
    near, _ = split_by_filter(base, F.col("event_id"), key_filter(touched.select(key_hash(F.col("_touched")))))
    subset = near.join(touched, near["event_id"] == touched["_touched"], "left_semi")
    if not touched.where(F.col("_touched").isNull()).isEmpty():
        subset = subset.unionByName(base.where(F.col("event_id").isNull()))
    return subset


def rebuild_days(spark: SparkSession, base_path: str, rules: RuleTables, spec: MigrationSpec,
                 partitioned_path: str, days, relations: list[str] | None = None,
                 keys=("source_relation",)) -> DataFrame:
    """Re-migrate the events of ``days`` and overwrite only those day partitions.

    Deduplication stays global: every id that has any base row on one of the
    days is deduplicated over *all* of its base rows, and the winners dated on
    those days replace the partitions.  Ids with no row on the days cannot
    win there, so the rest of the base is never shuffled.  The rebuilt events are
    stored once, as several steps read them.
    """
    from eventfold.sources.sinks import rebuild_days as overwrite_partitions
    subset = rows_of_days(spark, spark.read.parquet(base_path), days)
    rebuilt = write_table(final_stage(spark, subset, rules, spec, relations),
                          job_dir(spark, "rebuilt-events", uuid.uuid4().hex))
    return overwrite_partitions(rebuilt, partitioned_path, days, keys)


def inline_payloads(spark: SparkSession, mapping: dict[str, dict[str, str]], contexts: list[str]) -> DataFrame:
    """Inline payloads as one row per relation with an ``inline_<context>`` column each.

    Relations are matched ignoring case; when a relation appears more than
    once, its first entry wins.
    """
    seen: dict[str, dict[str, str]] = {}
    for relation, payloads in mapping.items():
        seen.setdefault(relation.strip().lower(), payloads)
    rows = [(rel, *[payloads.get(c) for c in contexts]) for rel, payloads in seen.items()]
    schema = "source_relation string" + "".join(f", inline_{c} string" for c in contexts)
    return spark.createDataFrame(rows, schema)
