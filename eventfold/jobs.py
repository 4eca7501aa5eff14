"""Runnable jobs: one function per migration job or report, taking (spark, root).

``root`` is the folder holding the raw source tables, the rule tables and the
configuration tables as ``<table>.parquet``.  Jobs write their tables under
the session's shared checkpoint folder (``spark.checkpoint.dir``) and return
the result as a DataFrame.

Reports run on the canonical table of a full migration; within one session
the migration of a given ``root`` is built once and reused by every report.
"""

from __future__ import annotations

import dataclasses
import hashlib
import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.config import CustomContext
from eventfold.operators.contexts import (
    GENERAL,
    FIRST_RULE,
    conditional_payload,
    context_column_map,
    resource_from_columns,
)
from eventfold.operators import analytics, context_checks, diagnostics, erasure, reports
from eventfold.operators.dedupe import KEEP
from eventfold.operators.normalize import normalize_source, passthrough_schema
from eventfold.operators.rules import (
    active_rules as collect_active_rules,
    match_event_rules as winning_rules,
    rank_conditional_rules as ranked_rules,
    relation_plan,
    rule_conflicts,
    static_payloads,
)
from eventfold.plans.migrate import (
    MigrationInputs,
    base_stage,
    build_checked_base,
    dedupe_base,
    kept_events,
    load_inputs,
    migrate,
    ranked_base,
    relations_frame,
)
from eventfold.plans.migrate import build_final_table as final_from_base
from eventfold.session import job_dir
from eventfold.sources.catalog import (
    DEFAULT_SOURCE_TABLES,
    declared_sources,
    read_sources,
    select_sources,
    table_path,
)
from eventfold.sources.sinks import publish_view, read_table, write_partitioned, write_table

# New contexts of the default run: one built from columns, one from context rules.
ADDED_CONTEXTS = (
    CustomContext("error_detail", "iglu:com.brightfield/error_detail/jsonschema/1-0-0",
                  {"code": ("error_code",), "message": ("error_message",)}),
    CustomContext("support_case", "iglu:com.brightfield/support_case/jsonschema/1-0-0"),
)

_lock = threading.Lock()
_built: dict[tuple[str, str], tuple[str, str]] = {}


def input_tag(root: str) -> str:
    """A name for the input folder that no other path shares, used to keep job outputs apart."""
    full = root.rstrip("/") if "://" in root else os.path.abspath(root)
    return f"{os.path.basename(full) or 'root'}-{hashlib.sha1(full.encode()).hexdigest()[:12]}"


def _new_dir(spark: SparkSession, job: str, root: str) -> str:
    """A folder of its own for each build, so that tables returned earlier stay readable."""
    return job_dir(spark, input_tag(root), f"{job}-{uuid.uuid4().hex}")


def canonical_base_path(spark: SparkSession, root: str) -> str:
    """Where the latest full migration of ``root`` keeps its base table."""
    canonical_build(spark, root)
    return _built[_build_key(spark, root)][0]


def canonical_events_path(spark: SparkSession, root: str) -> str:
    """Where the latest full migration of ``root`` keeps its canonical table."""
    canonical_build(spark, root)
    return _built[_build_key(spark, root)][1]


def _build_key(spark: SparkSession, root: str) -> tuple[str, str]:
    return job_dir(spark), input_tag(root)


def canonical_build(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, MigrationInputs]:
    """(base, canonical events, inputs) of the latest full migration of ``root`` in this session.

    The first use builds it; :func:`migrate_events` builds it anew, for changed sources.
    """
    inputs = load_inputs(spark, root)
    key = _build_key(spark, root)
    with _lock:
        paths = _built.get(key)
        if paths is None:
            out = _new_dir(spark, "canonical", root)
            paths = (f"{out}/base", f"{out}/events")
            migrate(spark, inputs, *paths)
            _built[key] = paths
    return read_table(spark, paths[0]), read_table(spark, paths[1]), inputs


def canonical_events(spark: SparkSession, root: str) -> DataFrame:
    return canonical_build(spark, root)[1]


def all_app_events(spark: SparkSession, root: str) -> DataFrame:
    """The latest canonical table of :func:`migrate_with_archive` in this session; the first use builds it."""
    key = (job_dir(spark), f"{input_tag(root)}-archive")
    if key not in _built:
        migrate_with_archive(spark, root)
    return read_table(spark, _built[key][1])


def _relations(inputs: MigrationInputs, spark: SparkSession) -> DataFrame:
    return relations_frame(spark, inputs.relations)


def _kept(spark: SparkSession, root: str, **kwargs) -> tuple[DataFrame, MigrationInputs]:
    base, _, inputs = canonical_build(spark, root)
    return kept_events(spark, base, inputs.rules, inputs.spec, inputs.relations, **kwargs), inputs


# ---- sources, rules and the base stage ------------------------------------
def select_sources_job(spark: SparkSession, root: str, include=(), exclude=()) -> DataFrame:
    """The relations a run with these include/exclude lists reads."""
    chosen = select_sources(declared_sources(root), include, exclude)
    frames = read_sources(spark, chosen)
    return relations_frame(spark, list(frames))


def active_rules(spark: SparkSession, root: str) -> DataFrame:
    """Active rules of the three rule tables with their relation keys."""
    return collect_active_rules(load_inputs(spark, root).rules)


def normalize_source_job(spark: SparkSession, root: str) -> DataFrame:
    """Every source row mapped to the 35 target columns, tagged with its relation."""
    inputs = load_inputs(spark, root)
    frames = read_sources(spark, inputs.sources)
    spec = inputs.spec
    out = [normalize_source(df, rel, spec).select("source_relation", *spec.target_names)
           for rel, df in frames.items()]
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def build_context_data(spark: SparkSession, root: str) -> DataFrame:
    """Per source row: its relation and one object per configured context."""
    inputs = load_inputs(spark, root)
    base = base_stage(spark, inputs)
    return base.select("source_relation", *[f"{c}_data" for c in inputs.spec.context_names])


def passthrough_columns(spark: SparkSession, root: str) -> DataFrame:
    """Source columns the 'all columns' base mode carries, with their type and table count."""
    inputs = load_inputs(spark, root)
    frames = read_sources(spark, inputs.sources)
    kept = passthrough_schema(list(frames.values()), inputs.spec)
    counts = {name: sum(1 for df in frames.values() if name in {c.lower() for c in df.columns})
              for name in kept}
    rows = [(name, dtype.simpleString(), counts[name]) for name, dtype in kept.items()]
    return spark.createDataFrame(rows, "column_name string, data_type string, table_count int")


def build_base_table(spark: SparkSession, root: str, include=(), exclude=()) -> DataFrame:
    """Base stage over the selected sources, written and read back."""
    if not (include or exclude):
        return canonical_build(spark, root)[0]
    return write_table(base_stage(spark, load_inputs(spark, root, include, exclude)),
                       f"{_new_dir(spark, 'build_base_table', root)}/base")


def match_event_rules(spark: SparkSession, root: str) -> DataFrame:
    """The winning event rule of each source relation."""
    inputs = load_inputs(spark, root)
    return winning_rules(_relations(inputs, spark), inputs.rules.event_rules)


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """One base row per event id, with the winning rule event of its relation."""
    base, _, inputs = canonical_build(spark, root)
    ranked = ranked_base(spark, base, inputs.relations, inputs.rules, inputs.spec)
    return dedupe_base(spark, ranked).select(*base.columns, "rule_event")


def rename_events(spark: SparkSession, root: str) -> DataFrame:
    """Original and renamed event name of every base row."""
    base, _, inputs = canonical_build(spark, root)
    ranked = ranked_base(spark, base, inputs.relations, inputs.rules, inputs.spec)
    return ranked.select("source_relation", "event_id", F.col("event_name").alias("original_event_name"),
                         F.coalesce("rule_event", "event_name").alias("event_name"))


def classify_event_type(spark: SparkSession, root: str) -> DataFrame:
    """The event type of each distinct renamed event name."""
    return canonical_events(spark, root).select("event_name", "event").distinct()


def resolve_app_id(spark: SparkSession, root: str) -> DataFrame:
    """App id per (relation, app name found in the source)."""
    base, _, inputs = canonical_build(spark, root)
    plan = relation_plan(_relations(inputs, spark), inputs.rules, inputs.spec).select(
        "source_relation", "mapped_app_id")
    pairs = base.select("source_relation", F.col("app_id").alias("source_app_id")).distinct()
    joined = pairs.join(F.broadcast(plan), "source_relation", "left")
    return joined.select("source_relation", "source_app_id",
                         F.coalesce("mapped_app_id", "source_app_id", F.lit("unknown")).alias("app_id"))


def _context_map(inputs: MigrationInputs, mode: str = FIRST_RULE) -> dict:
    return context_column_map(inputs.spec, mode, inputs.spec.target_names)


def wrap_standard_contexts(spark: SparkSession, root: str) -> DataFrame:
    """The standard context columns of each kept event."""
    kept, inputs = _kept(spark, root)
    cols = _context_map(inputs)
    return kept.select("event_id", *[cols[c] for c in inputs.spec.standard_contexts])


def resource_context(spark: SparkSession, root: str) -> DataFrame:
    """The column-built resource context of each kept event (before rule overrides)."""
    kept, inputs = _kept(spark, root)
    return kept.select("event_id", resource_from_columns(inputs.spec).alias("resource_context"))


def override_resource_context(spark: SparkSession, root: str) -> DataFrame:
    """The resource context column after static resource rules override it."""
    kept, inputs = _kept(spark, root)
    return kept.select("event_id", _context_map(inputs)[inputs.spec.resource_context])


def attach_static_contexts(spark: SparkSession, root: str) -> DataFrame:
    """The static payload per relation for each context type that rules can set."""
    inputs = load_inputs(spark, root)
    contexts = ["ui_element", "email_list", "resource"]
    statics = static_payloads(inputs.rules.static_rules, contexts).withColumnRenamed(
        "relation_key", "source_relation")
    rels = _relations(inputs, spark)
    return rels.join(statics, "source_relation", "left").select(
        "source_relation", *[F.col(f"static_{c}") for c in contexts])


def rank_conditional_rules(spark: SparkSession, root: str) -> DataFrame:
    """Active conditional rules numbered within relation key and context type."""
    return ranked_rules(load_inputs(spark, root).rules.conditional_rules)


def _conditions(spark: SparkSession, root: str, mode: str) -> DataFrame:
    kept, inputs = _kept(spark, root)
    cols = inputs.spec.target_names
    return kept.select("event_id",
                       conditional_payload("ui_element", mode, cols).alias("conditional_ui_element"),
                       conditional_payload("email_list", mode, cols).alias("conditional_email_list"))


def evaluate_conditions(spark: SparkSession, root: str) -> DataFrame:
    """First-rule evaluation of the conditional rules for each kept event."""
    return _conditions(spark, root, FIRST_RULE)


def evaluate_conditions_general(spark: SparkSession, root: str) -> DataFrame:
    """Documented evaluation (named field and operator, first match) for each kept event."""
    return _conditions(spark, root, GENERAL)


def merge_rule_contexts(spark: SparkSession, root: str) -> DataFrame:
    """The UI and email context columns of each kept event."""
    kept, inputs = _kept(spark, root)
    cols = _context_map(inputs)
    return kept.select("event_id", *[cols[c] for c in inputs.spec.rule_contexts])


# ---- migrations ------------------------------------------------------------
def migrate_events(spark: SparkSession, root: str, include=(), exclude=(),
                   tables=DEFAULT_SOURCE_TABLES) -> DataFrame:
    """Full rebuild of the canonical event table from the selected sources.

    ``include``, ``exclude`` and ``tables`` choose the sources as in
    :func:`~eventfold.plans.migrate.load_inputs`.  Reports that follow use a build
    of all default sources.
    """
    out = _new_dir(spark, "migrate_events", root)
    inputs = load_inputs(spark, root, include, exclude, tables)
    events = migrate(spark, inputs, f"{out}/base", f"{out}/events")
    if inputs.sources == load_inputs(spark, root).sources:
        with _lock:
            _built[_build_key(spark, root)] = (f"{out}/base", f"{out}/events")
    return events


def migrate_with_archive(spark: SparkSession, root: str, include=(), exclude=(), archive: str = "app_calls",
                         event_rules=("event_rules", "app_event_rules")) -> DataFrame:
    """Full rebuild from the source tables and an archive whose rows name their own relation.

    ``include`` and ``exclude`` choose among all relations, the archive's too.
    """
    out = _new_dir(spark, "migrate_with_archive", root)
    inputs = load_inputs(spark, root, include, exclude, archive=archive, event_rules=event_rules)
    events = migrate(spark, inputs, f"{out}/base", f"{out}/events")
    if not (include or exclude):
        with _lock:
            _built[job_dir(spark), f"{input_tag(root)}-archive"] = (f"{out}/base", f"{out}/events")
    return events


def migrate_custom_contexts(spark: SparkSession, root: str, contexts=ADDED_CONTEXTS) -> DataFrame:
    """Full migration with one more column for each of ``contexts``."""
    out = _new_dir(spark, "migrate_custom_contexts", root)
    inputs = load_inputs(spark, root)
    inputs = dataclasses.replace(inputs, spec=inputs.spec.with_contexts(list(contexts)))
    return migrate(spark, inputs, f"{out}/base", f"{out}/events")


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Base stage that sets rows unfit for loading aside; returns those, with the reasons."""
    _, aside = build_checked_base(spark, load_inputs(spark, root), _new_dir(spark, "quarantine_bad_rows", root))
    return aside.select("source_relation", "event_id", "collector_tstamp", "reasons")


def _final_from_stored_base(spark: SparkSession, root: str, job: str, **kwargs) -> DataFrame:
    _, _, inputs = canonical_build(spark, root)
    return final_from_base(spark, canonical_base_path(spark, root), inputs.rules, inputs.spec,
                           _new_dir(spark, job, root) + "/events", relations=inputs.relations, **kwargs)


def build_final_table(spark: SparkSession, root: str) -> DataFrame:
    """Final stage alone, reading the stored base table of the full migration."""
    return _final_from_stored_base(spark, root, "build_final_table")


def migrate_dev_sample(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    """Full migration on at most ``n`` rows per source table."""
    out = _new_dir(spark, "migrate_dev_sample", root)
    return migrate(spark, load_inputs(spark, root), f"{out}/base", f"{out}/events", row_limit=n)


def migrate_time_range(spark: SparkSession, root: str, start: str = "2024-01-01",
                       end: str = "2024-02-01") -> DataFrame:
    """Migration of events with start <= derived_tstamp < end, filtered before dedupe."""
    out = _new_dir(spark, "migrate_time_range", root)
    return migrate(spark, load_inputs(spark, root), f"{out}/base", f"{out}/events",
                   time_range=(start, end))


def migrate_general_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Full migration with the documented conditional-rule evaluation."""
    return _final_from_stored_base(spark, root, "migrate_general_conditions", mode=GENERAL)


def migrate_keep_null_ids(spark: SparkSession, root: str) -> DataFrame:
    """Full migration in which every NULL-id row stays its own event."""
    return _final_from_stored_base(spark, root, "migrate_keep_null_ids", null_ids=KEEP)


def migrate_with_passthrough(spark: SparkSession, root: str) -> DataFrame:
    """Base stage in 'all columns' mode, written and read back."""
    inputs = load_inputs(spark, root)
    out = _new_dir(spark, "migrate_with_passthrough", root)
    return write_table(base_stage(spark, inputs, passthrough=True), f"{out}/base")


def write_events_partitioned(spark: SparkSession, root: str, keys=("source_relation",)) -> DataFrame:
    """The canonical table laid out by event date and clustered by ``keys``."""
    events = canonical_events(spark, root)
    out = _new_dir(spark, "write_events_partitioned", root)
    stored = write_partitioned(events, f"{out}/events", keys)
    return stored.select(*events.columns, "event_date")


def publish_events_view(spark: SparkSession, root: str, view_name: str = "canonical_events") -> DataFrame:
    """The canonical table exposed under a stable view name."""
    return publish_view(spark, view_name, canonical_events_path(spark, root))


# ---- reports on the canonical table ---------------------------------------
def report_classification(spark: SparkSession, root: str) -> DataFrame:
    """Canonical rows per relation, original name and event type."""
    return reports.report_classification(canonical_events(spark, root))


def report_top_events(spark: SparkSession, root: str) -> DataFrame:
    """Classification groups ranked by volume."""
    return reports.report_top_events(canonical_events(spark, root))


def report_context_status(spark: SparkSession, root: str, pattern: str = "web.%") -> DataFrame:
    """UI/email context labels for events of relations matching ``pattern``."""
    _, events, inputs = canonical_build(spark, root)
    return reports.report_context_status(events, inputs.spec, pattern)


def report_schema_uris(spark: SparkSession, root: str) -> DataFrame:
    """Distinct schema URI pairs of UI and email contexts."""
    _, events, inputs = canonical_build(spark, root)
    return reports.report_schema_uris(events, inputs.spec)


def report_completeness(spark: SparkSession, root: str) -> DataFrame:
    """One-row completeness summary."""
    _, events, inputs = canonical_build(spark, root)
    return reports.report_completeness(events, inputs.spec)


def report_ui_payloads(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First UI payloads with their first item's action and name."""
    _, events, inputs = canonical_build(spark, root)
    return reports.report_ui_payloads(events, inputs.spec, n)


def report_email_payloads(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First email payloads with their first list's id and name."""
    _, events, inputs = canonical_build(spark, root)
    return reports.report_email_payloads(events, inputs.spec, n)


def report_scale(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Size and spread of the canonical table."""
    return reports.report_scale(canonical_events(spark, root), as_of)


def report_source_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows and event-time range per source schema."""
    return reports.report_source_volume(canonical_events(spark, root))


def report_daily_quality(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    """Daily counts for the newest 30 days since as_of - 30."""
    return reports.report_daily_quality(canonical_events(spark, root), as_of)


def report_health(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """One-row production health summary."""
    return reports.report_health(canonical_events(spark, root), as_of)


def report_context_coverage(spark: SparkSession, root: str) -> DataFrame:
    """UI/email context coverage per source schema."""
    _, events, inputs = canonical_build(spark, root)
    return reports.report_context_coverage(events, inputs.spec)


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Base versus canonical rows per relation."""
    base, events, _ = canonical_build(spark, root)
    return reports.reconcile_counts(base, events)


def report_context_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of rule contexts whose payload equals an active rule payload."""
    _, events, inputs = canonical_build(spark, root)
    return reports.report_context_accuracy(events, inputs.spec, inputs.rules.static_rules,
                                           inputs.rules.conditional_rules)


def report_payload_shapes(spark: SparkSession, root: str) -> DataFrame:
    """JSON shapes of the attached rule payloads, per relation and context type."""
    _, events, inputs = canonical_build(spark, root)
    return reports.report_payload_shapes(events, inputs.spec)


def validate_contexts(spark: SparkSession, root: str, fields=None) -> DataFrame:
    """Problems of the attached contexts with their schemas' fields, and the events that show them."""
    _, events, inputs = canonical_build(spark, root)
    return context_checks.validate_contexts(events, inputs.spec, fields)


def report_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Pass/fail on the four production targets."""
    base, events, inputs = canonical_build(spark, root)
    matched = winning_rules(_relations(inputs, spark), inputs.rules.event_rules)
    unmatched = matched.where(F.col("source_pattern").isNull()).select("source_relation")
    flags = diagnostics.conversion_flags(read_sources(spark, inputs.sources), inputs.spec)
    return reports.report_acceptance(base, events, inputs.spec, inputs.rules.static_rules,
                                     inputs.rules.conditional_rules, unmatched, flags)


def report_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """Canonical rows per relation and arrival-delay bucket."""
    return reports.report_arrival_delay(canonical_events(spark, root))


def report_event_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Missing or implausible event times per relation."""
    return reports.report_event_time_anomalies(canonical_events(spark, root))


def report_event_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Original names differing only in case or surrounding white space."""
    return reports.report_event_name_variants(canonical_events(spark, root))


# ---- diagnostics of sources, column map and rules -------------------------
def report_unclassified_relations(spark: SparkSession, root: str) -> DataFrame:
    """Relations no active event rule covers, with their volume."""
    base, _, inputs = canonical_build(spark, root)
    matched = winning_rules(_relations(inputs, spark), inputs.rules.event_rules)
    return diagnostics.report_unclassified_relations(base, matched)


def report_rule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Every applying event rule per relation, ranked."""
    inputs = load_inputs(spark, root)
    return rule_conflicts(_relations(inputs, spark), inputs.rules.event_rules)


def validate_rule_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rules that can never fire, are ambiguous or carry invalid payloads."""
    inputs = load_inputs(spark, root)
    r = inputs.rules
    return diagnostics.validate_rule_tables(_relations(inputs, spark), r.event_rules, r.static_rules,
                                            r.conditional_rules, inputs.spec)


def report_alias_usage(spark: SparkSession, root: str) -> DataFrame:
    """Which alias supplied each target's value, per relation."""
    inputs = load_inputs(spark, root)
    return diagnostics.report_alias_usage(read_sources(spark, inputs.sources), inputs.spec)


def report_cast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Present source values that fail conversion to their target type."""
    inputs = load_inputs(spark, root)
    return diagnostics.report_cast_errors(read_sources(spark, inputs.sources), inputs.spec)


def report_dedupe_losses(spark: SparkSession, root: str) -> DataFrame:
    """Base rows dropped by deduplication per losing and winning relation."""
    base, _, inputs = canonical_build(spark, root)
    ranked = ranked_base(spark, base, inputs.relations, inputs.rules, inputs.spec)
    return diagnostics.report_dedupe_losses(ranked)


def profile_source_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Type, fill rate and fed targets of every source column."""
    inputs = load_inputs(spark, root)
    return diagnostics.profile_source_schemas(spark, read_sources(spark, inputs.sources), inputs.spec)


def report_unused_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Configured aliases no source table has."""
    inputs = load_inputs(spark, root)
    aliases = spark.read.parquet(table_path(root, "column_aliases"))
    return diagnostics.report_unused_aliases(spark, read_sources(spark, inputs.sources), aliases)


# ---- analytics -------------------------------------------------------------
def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors per day and app."""
    return analytics.approx_daily_visitors(canonical_events(spark, root))


def approx_arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and tail arrival delays per relation."""
    return analytics.approx_arrival_delay_quantiles(canonical_events(spark, root))


def sessionize_events(spark: SparkSession, root: str) -> DataFrame:
    """Visits per device with 30-minute inactivity gaps."""
    return analytics.sessionize_events(canonical_events(spark, root))


def build_session_table(spark: SparkSession, root: str) -> DataFrame:
    """The visits table: one row per session of a device, written and read back."""
    return write_table(analytics.build_session_table(canonical_events(spark, root)),
                       f"{_new_dir(spark, 'build_session_table', root)}/sessions")


def attribute_form_submits(spark: SparkSession, root: str) -> DataFrame:
    """Form submissions of all sources and archived apps with the marketing touch they are credited to."""
    return analytics.attribute_form_submits(all_app_events(spark, root))


def stitch_user_identities(spark: SparkSession, root: str) -> DataFrame:
    """Device ids joined into identities through shared user ids."""
    return analytics.stitch_user_identities(spark, canonical_events(spark, root))


def build_user_table(spark: SparkSession, root: str) -> DataFrame:
    """The users table: one row per person across devices, sites and apps, written and read back."""
    return write_table(analytics.build_user_table(all_app_events(spark, root)),
                       f"{_new_dir(spark, 'build_user_table', root)}/users")


def erase_users(spark: SparkSession, root: str, user_ids: DataFrame) -> DataFrame:
    """Writes the events of all sources and apps without these users'; returns the log of erased rows."""
    _, log = erasure.erase_users(all_app_events(spark, root), user_ids, f"{_new_dir(spark, 'erase_users', root)}/events")
    return log


def suggest_event_rules(spark: SparkSession, root: str) -> DataFrame:
    """Proposed event names for relations no rule covers."""
    _, events, inputs = canonical_build(spark, root)
    matched = winning_rules(_relations(inputs, spark), inputs.rules.event_rules)
    return analytics.suggest_event_rules(events, matched)


def detect_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days whose per-schema event volume departs from the trailing median."""
    return analytics.detect_volume_anomalies(canonical_events(spark, root))
