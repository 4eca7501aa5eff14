"""Data-quality reports over the canonical event table.

Each report is a function from DataFrames to a DataFrame: a filter, a
partial aggregate, one shuffle and a final aggregate; sorted output only
where the report is a ranking.  Distinct counts are exact.  "Has a context"
means the context array is not ``[]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.config import MigrationSpec
from eventfold.functions.envelope import first_item_schema, has_context, payload_json_text
from eventfold.functions.patterns import relation_schema, sql_like
from eventfold.sources.sinks import MICROS_PER_DAY, utc_date, utc_midnight, utc_timestamp

UI = "ui_element"
EMAIL = "email_list"


def _ctx(spec: MigrationSpec, name: str) -> Column:
    return F.col(spec.context_column(name))


def report_classification(events: DataFrame) -> DataFrame:
    """Rows per (relation, original name, event type), by relation then name."""
    return (events.groupBy("source_relation", "original_event_name", "event")
                  .agg(F.count(F.lit(1)).alias("event_count"))
                  .orderBy("source_relation", "original_event_name"))


def report_top_events(events: DataFrame) -> DataFrame:
    """The classification groups ranked by volume, largest first."""
    return (events.groupBy("source_relation", "original_event_name", "event")
                  .agg(F.count(F.lit(1)).alias("event_count"))
                  .orderBy(F.desc("event_count"), "source_relation", "original_event_name", "event"))


def report_context_status(events: DataFrame, spec: MigrationSpec, pattern: str = "web.%") -> DataFrame:
    """UI and email context labels for each event of relations matching ``pattern``."""
    status = ["source_relation", "original_event_name", "ui_status", "email_status"]
    # labelled first, so that the sort moves two words per event and not its contexts
    return (events.where(sql_like(F.col("source_relation"), F.lit(pattern)))
                  .withColumns({"ui_status": F.when(has_context(_ctx(spec, UI)), "Has UI Context")
                                              .otherwise("No UI Context"),
                                "email_status": F.when(has_context(_ctx(spec, EMAIL)), "Has Email Context")
                                                 .otherwise("No Email Context")})
                  .select("event_id", *status)
                  .orderBy("source_relation", "event_id")  # the id spreads a busy relation over tasks
                  .select(*status))


def report_schema_uris(events: DataFrame, spec: MigrationSpec) -> DataFrame:
    """Distinct (UI URI, email URI) pairs among rows with either context."""
    ui, email = _ctx(spec, UI), _ctx(spec, EMAIL)
    return (events.where(has_context(ui) | has_context(email))
                  .select(first_item_schema(ui).alias("ui_schema"),
                          first_item_schema(email).alias("email_schema"))
                  .distinct())


def report_completeness(events: DataFrame, spec: MigrationSpec) -> DataFrame:
    """One row: totals, filled ids and tags, renamed events, context counts."""
    return events.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("event_id").alias("has_event_id"),
        F.count("source_relation").alias("has_source_relation"),
        F.count_if(F.col("event") != F.col("original_event_name")).alias("reclassified_events"),
        F.count_if(has_context(_ctx(spec, UI))).alias("ui_context_events"),
        F.count_if(has_context(_ctx(spec, EMAIL))).alias("email_context_events"))


def _first_payloads(events: DataFrame, column: Column, n: int) -> DataFrame:
    return (events.where(has_context(column))
                  .orderBy(F.col("source_relation").asc_nulls_last(), F.col("event_id").asc_nulls_last())
                  .limit(n))


def report_ui_payloads(events: DataFrame, spec: MigrationSpec, n: int = 10) -> DataFrame:
    """First ``n`` UI payloads by relation and id, with item 0's action and name."""
    ui = _ctx(spec, UI)
    data = F.get(ui, 0)["data"]
    return _first_payloads(events, ui, n).select(
        "source_relation",
        F.try_variant_get(data, "$[0].action", "string").alias("action"),
        F.try_variant_get(data, "$[0].name", "string").alias("name"),
        payload_json_text(ui).alias("full_data"))


def _integer_at(data: Column, path: str) -> Column:
    value = F.try_variant_get(data, path, "variant")
    is_int = F.schema_of_variant(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(is_int, F.try_variant_get(data, path, "int"))


def report_email_payloads(events: DataFrame, spec: MigrationSpec, n: int = 10) -> DataFrame:
    """First ``n`` email payloads by relation and id, with list 0's integer id and name."""
    email = _ctx(spec, EMAIL)
    data = F.get(email, 0)["data"]
    return _first_payloads(events, email, n).select(
        "source_relation",
        _integer_at(data, "$[0].id").alias("list_id"),
        F.try_variant_get(data, "$[0].name", "string").alias("list_name"),
        payload_json_text(email).alias("full_data"))


def report_scale(events: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Size and spread after a scaling step."""
    return events.agg(
        F.lit("Current Scale").alias("scale_level"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("source_relation").alias("unique_sources"),
        utc_timestamp(as_of).alias("measured_at"))


def report_source_volume(events: DataFrame) -> DataFrame:
    """Per source schema: rows and earliest/latest event time, largest first."""
    return (events.groupBy(relation_schema(F.col("source_relation")).alias("source_schema"))
                  .agg(F.count(F.lit(1)).alias("row_count"),
                       F.min("derived_tstamp").alias("earliest_event"),
                       F.max("derived_tstamp").alias("latest_event"))
                  .orderBy(F.desc("row_count"), "source_schema"))


def report_daily_quality(events: DataFrame, as_of: str = "2024-12-31", days: int = 30) -> DataFrame:
    """Per UTC day since as_of - days (no upper bound): rows, relations, NULL ids; newest days."""
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    start_ts = F.timestamp_micros(F.unix_date(start).cast("long") * F.lit(MICROS_PER_DAY))
    return (events.where(F.col("derived_tstamp") >= start_ts)
                  .groupBy(utc_midnight(F.col("derived_tstamp")).cast("timestamp").alias("event_date"))
                  .agg(F.count(F.lit(1)).alias("daily_events"),
                       F.count_distinct("source_relation").alias("unique_sources_per_day"),
                       F.count_if(F.col("event_id").isNull()).alias("null_event_ids"))
                  .orderBy(F.desc("event_date"))
                  .limit(days))


def report_health(events: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """One-row production health summary."""
    return events.agg(
        F.lit("Production Migration").alias("status"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct(utc_date(F.col("derived_tstamp"))).alias("days_of_data"),
        F.min("derived_tstamp").alias("earliest_event"),
        F.max("derived_tstamp").alias("latest_event"),
        F.count_distinct("source_relation").alias("total_sources"),
        utc_timestamp(as_of).alias("check_time"))


def report_context_coverage(events: DataFrame, spec: MigrationSpec) -> DataFrame:
    """Per source schema: rows, UI and email context counts, UI share in percent."""
    agg = (events.groupBy(relation_schema(F.col("source_relation")).alias("source"))
                 .agg(F.count(F.lit(1)).alias("total_events"),
                      F.count_if(has_context(_ctx(spec, UI))).alias("ui_contexts"),
                      F.count_if(has_context(_ctx(spec, EMAIL))).alias("email_contexts")))
    pct = F.round(F.col("ui_contexts").cast("decimal(20,0)") * F.lit(100) / F.col("total_events"), 2)
    return (agg.withColumn("ui_context_pct", pct.cast("double"))
               .orderBy(F.desc("total_events"), "source"))


def reconcile_counts(base: DataFrame, events: DataFrame) -> DataFrame:
    """Input versus output rows per relation; missing sides count 0."""
    b = base.groupBy("source_relation").agg(
        F.count(F.lit(1)).alias("base_rows"),
        F.count_distinct("event_id").alias("base_distinct_ids"),
        F.count_if(F.col("event_id").isNull()).alias("base_null_ids"))
    f = events.groupBy("source_relation").agg(F.count(F.lit(1)).alias("final_rows"))
    joined = b.join(f, b["source_relation"].eqNullSafe(f["source_relation"]), "full")
    return joined.select(
        F.coalesce(b["source_relation"], f["source_relation"]).alias("source_relation"),
        F.coalesce("base_rows", F.lit(0)).alias("base_rows"),
        F.coalesce("base_distinct_ids", F.lit(0)).alias("base_distinct_ids"),
        F.coalesce("base_null_ids", F.lit(0)).alias("base_null_ids"),
        F.coalesce("final_rows", F.lit(0)).alias("final_rows"),
        (F.coalesce("base_rows", F.lit(0)) - F.coalesce("final_rows", F.lit(0))).alias("rows_removed"))


# ---- rule-payload accuracy -----------------------------------------------
def canonical_json(text: Column) -> Column:
    """JSON text with sorted keys and no spaces, NULL when not valid JSON."""
    return F.to_json(F.try_parse_json(text))


def allowed_payloads(static_rules: DataFrame, conditional_rules: DataFrame,
                     contexts: list[str]) -> DataFrame:
    """Per relation key: the set of active payloads (canonical JSON) per rule context."""
    from eventfold.operators.rules import active_conditional_rules, active_static_rules
    st = active_static_rules(static_rules).select("relation_key", "context_type", "context_data")
    co = active_conditional_rules(conditional_rules).select("relation_key", "context_type", "context_data")
    payloads = st.unionByName(co).where(F.col("context_type").isin(contexts))
    aggs = [F.collect_set(F.when(F.col("context_type") == c, canonical_json(F.col("context_data"))))
             .alias(f"allowed_{c}") for c in contexts]
    return payloads.groupBy("relation_key").agg(*aggs)


def _with_allowed(events: DataFrame, static_rules: DataFrame, conditional_rules: DataFrame,
                  contexts: list[str]) -> DataFrame:
    allowed = allowed_payloads(static_rules, conditional_rules, contexts)
    return events.join(F.broadcast(allowed), events["source_relation"] == allowed["relation_key"], "left")


def _matches(spec: MigrationSpec, context: str) -> Column:
    column = _ctx(spec, context)
    return F.coalesce(F.array_contains(F.col(f"allowed_{context}"), payload_json_text(column)), F.lit(False))


def report_context_accuracy(events: DataFrame, spec: MigrationSpec, static_rules: DataFrame,
                            conditional_rules: DataFrame) -> DataFrame:
    """Per relation and rule context type: rows with the context and how many match a rule."""
    contexts = [UI, EMAIL]
    joined = _with_allowed(events, static_rules, conditional_rules, contexts)
    parts = []
    for c in contexts:
        parts.append(joined.where(has_context(_ctx(spec, c))).select(
            "source_relation", F.lit(c).alias("context_type"), _matches(spec, c).alias("ok")))
    stacked = parts[0].unionByName(parts[1])
    return (stacked.groupBy("source_relation", "context_type")
                   .agg(F.count(F.lit(1)).alias("with_context"), F.count_if("ok").alias("matching"))
                   .withColumn("accuracy", F.col("matching") / F.col("with_context")))


def payload_shape(data: Column) -> Column:
    """Top-level JSON shape of a variant payload.

    ``array of objects`` is a non-empty array whose non-null items are all
    objects (the shape the UI and email contexts are read with); other arrays
    are ``array``; then ``object``, ``null`` and ``scalar``.
    """
    schema = F.schema_of_variant(data)
    return (F.when(data.isNull() | (schema == "VOID"), "null")
             .when(schema.startswith("ARRAY<OBJECT<"), "array of objects")
             .when(schema.startswith("ARRAY<"), "array")
             .when(schema.startswith("OBJECT<"), "object")
             .otherwise("scalar"))


def report_payload_shapes(events: DataFrame, spec: MigrationSpec) -> DataFrame:
    """Per relation, rule context type and payload shape: events and distinct payloads.

    Catches rule payloads whose shape differs from the array of objects the
    contexts are read with (``expected_shape`` false).  Two aggregations, both
    partial before their shuffle: (relation, type, shape, payload text) first,
    whose groups number the distinct rule payloads, not the events.
    """
    parts = [events.where(has_context(_ctx(spec, c)))
                   .select("source_relation", F.lit(c).alias("context_type"),
                           F.get(_ctx(spec, c), 0).getField("data").alias("_data"))
             for c in (UI, EMAIL)]
    stacked = parts[0].unionByName(parts[1])
    per_payload = (stacked.select("source_relation", "context_type",
                                  payload_shape(F.col("_data")).alias("payload_shape"),
                                  F.to_json("_data").alias("_text"))
                          .groupBy("source_relation", "context_type", "payload_shape", "_text")
                          .agg(F.count(F.lit(1)).alias("_n")))
    return (per_payload.groupBy("source_relation", "context_type", "payload_shape")
                       .agg(F.sum("_n").alias("events"), F.count(F.lit(1)).alias("distinct_payloads"))
                       .withColumn("expected_shape", F.col("payload_shape") == "array of objects"))


def report_acceptance(base_rows: DataFrame, events: DataFrame, spec: MigrationSpec,
                      static_rules: DataFrame, conditional_rules: DataFrame,
                      unmatched_relations: DataFrame, conversion_flags: DataFrame) -> DataFrame:
    """Pass or fail on completeness, context accuracy, unclassified share and errors.

    ``unmatched_relations``: relations with no winning event rule.
    ``conversion_flags``: one boolean ``failed`` per source row (base order).
    """
    contexts = [UI, EMAIL]
    b = base_rows.agg(F.count_distinct("event_id").alias("ids"),
                      F.count_if(F.col("event_id").isNull()).alias("null_rows"))
    joined = _with_allowed(events, static_rules, conditional_rules, contexts)
    unmatched = F.broadcast(unmatched_relations.select(F.col("source_relation").alias("_unmatched")))
    joined = joined.join(unmatched, joined["source_relation"] == unmatched["_unmatched"], "left")
    with_ctx = has_context(_ctx(spec, UI)) | has_context(_ctx(spec, EMAIL))
    accurate = ((~has_context(_ctx(spec, UI)) | _matches(spec, UI))
                & (~has_context(_ctx(spec, EMAIL)) | _matches(spec, EMAIL)))
    f = joined.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(with_ctx).alias("ctx_rows"),
                   F.count_if(with_ctx & accurate).alias("ctx_ok"),
                   F.count_if(F.col("_unmatched").isNotNull()).alias("unclassified"))
    e = conversion_flags.agg(F.count(F.lit(1)).alias("src_rows"), F.count_if("failed").alias("failed"))
    out = _side_by_side(b, f, e)
    completeness = F.coalesce(F.try_divide("rows", F.col("ids") + F.col("null_rows")), F.lit(1.0))
    accuracy = F.when(F.col("ctx_rows") == 0, F.lit(1.0)).otherwise(F.try_divide("ctx_ok", "ctx_rows"))
    unclassified = F.coalesce(F.try_divide("unclassified", "rows"), F.lit(0.0))
    errors = F.coalesce(F.try_divide("failed", "src_rows"), F.lit(0.0))
    res = out.select(completeness.alias("completeness"), accuracy.cast("double").alias("context_accuracy"),
                     unclassified.cast("double").alias("unclassified_share"),
                     errors.cast("double").alias("error_share"))
    return (res.withColumn("completeness_pass", F.col("completeness") > 0.99)
               .withColumn("accuracy_pass", F.col("context_accuracy") == 1.0)
               .withColumn("unclassified_pass", F.col("unclassified_share") < 0.01)
               .withColumn("error_pass", F.col("error_share") < 0.001)
               .withColumn("passed", F.col("completeness_pass") & F.col("accuracy_pass")
                           & F.col("unclassified_pass") & F.col("error_pass")))


def _side_by_side(*frames: DataFrame) -> DataFrame:
    """Place one-row aggregates next to each other (a join of 1 x 1 rows on a constant key)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")


# ---- time-based diagnostics ----------------------------------------------
DELAY_BUCKETS = [("<1m", 60), ("1m-1h", 3600), ("1h-1d", 86400), ("1d-7d", 7 * 86400),
                 ("7d-30d", 30 * 86400)]


def report_arrival_delay(events: DataFrame) -> DataFrame:
    """Rows per relation and arrival-delay bucket (collector minus event time)."""
    micros = F.unix_micros(F.col("collector_tstamp")) - F.unix_micros(F.col("derived_tstamp"))
    bucket = F.when(micros.isNull(), F.lit("unknown")).when(micros < 0, F.lit("negative"))
    for name, upper in DELAY_BUCKETS:
        bucket = bucket.when(micros < F.lit(upper * 1_000_000), F.lit(name))
    bucket = bucket.otherwise(F.lit(">=30d"))
    return events.groupBy("source_relation", bucket.alias("delay_bucket")).agg(F.count(F.lit(1)).alias("events"))


def report_event_time_anomalies(events: DataFrame, span_start: str = "2023-01-01",
                                span_end: str = "2025-01-01") -> DataFrame:
    """Per relation: missing, pre-span, post-receipt and future event times."""
    ts, rc = F.col("derived_tstamp"), F.col("collector_tstamp")
    start, end = utc_timestamp(span_start), utc_timestamp(span_end)
    late = F.unix_micros(ts) - F.unix_micros(rc) > F.lit(MICROS_PER_DAY)
    return events.groupBy("source_relation").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(ts.isNull()).alias("null_time"),
        F.count_if(ts < start).alias("before_span"),
        F.count_if(late).alias("after_receipt"),
        F.count_if(ts >= end).alias("future_of_span"))


def report_event_name_variants(events: DataFrame) -> DataFrame:
    """Original names that differ only in case or surrounding white space."""
    name = F.col("original_event_name")
    # upper case first joins letters that differ only there, such as sharp s and ss; of sigma's two lower forms one is kept
    plain = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    norm = F.lower(F.translate(F.upper(plain), "\u03a3", "\u03c3"))
    counts = (events.where(name.isNotNull())
                    .groupBy(norm.alias("norm"), name.alias("variant"))
                    .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("norm")
    return (counts.withColumn("_variants", F.count(F.lit(1)).over(w))
                  .where(F.col("_variants") >= 2).drop("_variants"))
