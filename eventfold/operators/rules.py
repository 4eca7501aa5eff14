"""Rule tables: activity, event-rule matching and per-relation rule plans.

Every rule is keyed on the relation tag, never on a value of the event, so
rules are resolved once per *relation* rather than once per event: the
selected relations (a handful, or a few hundred) are matched against the
rules here, and the result, one row per relation, is broadcast onto the
events.  The events themselves never take part in a theta join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.config import MigrationSpec
from eventfold.functions.patterns import relation_schema, sql_like
from eventfold.sources.catalog import RuleTables

NO_PRIORITY = 999999


def _is_active(df: DataFrame) -> Column:
    return F.coalesce(F.col("is_active"), F.lit(False))


def context_relation_key(schema: Column, table: Column) -> Column:
    """``lower(schema || '.' || table)``, spaces kept (a NULL part gives NULL)."""
    return F.lower(F.concat(schema, F.lit("."), table))


def active_event_rules(rules: DataFrame) -> DataFrame:
    return rules.where(_is_active(rules)).select(
        "snowplow_event", "source_pattern", "pattern_type", F.col("priority").cast("int").alias("priority"))


def active_static_rules(rules: DataFrame) -> DataFrame:
    return rules.where(_is_active(rules)).select(
        context_relation_key(F.col("table_schema"), F.col("table_name")).alias("relation_key"),
        "context_type", "context_data")


def active_conditional_rules(rules: DataFrame) -> DataFrame:
    return rules.where(_is_active(rules)).select(
        context_relation_key(F.col("table_schema"), F.col("table_name")).alias("relation_key"),
        "context_type", "condition_field", "condition_operator", "condition_value", "context_data",
        F.col("rule_order").cast("int").alias("rule_order"))


def active_rules(rules: RuleTables) -> DataFrame:
    """All active rules of the three tables in one shape, tagged by kind."""
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    ev = active_event_rules(rules.event_rules).select(
        F.lit("event").alias("rule_kind"), F.col("source_pattern").alias("relation_key"),
        "snowplow_event", "pattern_type", "priority", null_s.alias("context_type"),
        null_s.alias("condition_field"), null_s.alias("condition_operator"),
        null_s.alias("condition_value"), null_s.alias("context_data"), null_i.alias("rule_order"))
    st = active_static_rules(rules.static_rules).select(
        F.lit("static").alias("rule_kind"), "relation_key", null_s.alias("snowplow_event"),
        null_s.alias("pattern_type"), null_i.alias("priority"), "context_type",
        null_s.alias("condition_field"), null_s.alias("condition_operator"),
        null_s.alias("condition_value"), "context_data", null_i.alias("rule_order"))
    co = active_conditional_rules(rules.conditional_rules).select(
        F.lit("conditional").alias("rule_kind"), "relation_key", null_s.alias("snowplow_event"),
        null_s.alias("pattern_type"), null_i.alias("priority"), "context_type",
        "condition_field", "condition_operator", "condition_value", "context_data", "rule_order")
    return ev.unionByName(st).unionByName(co)


def rule_applies(relation: Column, pattern: Column, pattern_type: Column) -> Column:
    """EXACT: lower(pattern) equals the tag; LIKE: the tag matches lower(pattern).

    Any other pattern type, including lower-case 'like' and 'REGEX', never applies.
    """
    lowered = F.lower(pattern)
    return (F.when(pattern_type == "EXACT", relation == lowered)
            .when(pattern_type == "LIKE", sql_like(relation, lowered))
            .otherwise(F.lit(False)))


def winner_order() -> list[Column]:
    """Rule precedence: priority (NULL as 999999), pattern, event name NULL last."""
    return [F.coalesce(F.col("priority"), F.lit(NO_PRIORITY)).asc(),
            F.col("source_pattern").asc_nulls_last(),
            F.col("snowplow_event").asc_nulls_last()]


def applying_rules(relations: DataFrame, event_rules: DataFrame) -> DataFrame:
    """Every (relation, active rule) pair where the rule applies.

    Both sides are configuration-sized (declared relations x rule rows); the
    rule side is broadcast and the pattern test runs as a nested-loop join of
    these two small tables only.
    """
    rules = active_event_rules(event_rules)
    joined = relations.join(
        F.broadcast(rules),
        rule_applies(F.col("source_relation"), F.col("source_pattern"), F.col("pattern_type")),
        "inner")
    return joined.select("source_relation", "snowplow_event", "source_pattern", "priority")


def rule_conflicts(relations: DataFrame, event_rules: DataFrame) -> DataFrame:
    """Every applying rule per relation, ranked in winner order from 1."""
    w = Window.partitionBy("source_relation").orderBy(*winner_order())
    return (applying_rules(relations, event_rules)
            .withColumn("rule_rank", F.row_number().over(w).cast("int"))
            .select("source_relation", "rule_rank", "snowplow_event", "source_pattern", "priority"))


def match_event_rules(relations: DataFrame, event_rules: DataFrame) -> DataFrame:
    """The winning rule per relation; all-NULL rule columns when none applies."""
    best = rule_conflicts(relations, event_rules).where("rule_rank = 1").drop("rule_rank")
    return relations.join(F.broadcast(best), "source_relation", "left").select(
        "source_relation", "snowplow_event", "source_pattern", "priority")


def static_payloads(static_rules: DataFrame, contexts: list[str]) -> DataFrame:
    """One row per relation key: the smallest active payload text per context type."""
    active = active_static_rules(static_rules)
    aggs = [F.min(F.when(F.col("context_type") == c, F.col("context_data"))).alias(f"static_{c}")
            for c in contexts]
    return active.where(F.col("context_type").isin(contexts)).groupBy("relation_key").agg(*aggs)


def rank_conditional_rules(conditional_rules: DataFrame) -> DataFrame:
    """Active conditional rules numbered within (relation key, context type).

    Order: rule_order (NULL last), condition_field, condition_value (NULL
    last), context_data -- a total order, so the numbering does not depend on
    the rule table's row order.
    """
    order = [F.col("rule_order").asc_nulls_last(), F.col("condition_field").asc_nulls_last(),
             F.col("condition_value").asc_nulls_last(), F.col("context_data").asc_nulls_last(),
             F.col("condition_operator").asc_nulls_last()]
    w = Window.partitionBy("relation_key", "context_type").orderBy(*order)
    return (active_conditional_rules(conditional_rules)
            .withColumn("rule_rank", F.row_number().over(w).cast("int"))
            .select("relation_key", "context_type", "rule_rank", "condition_field",
                    "condition_operator", "condition_value", "context_data"))


def conditional_rule_arrays(conditional_rules: DataFrame, contexts: list[str]) -> DataFrame:
    """One row per relation key: each context's ranked rules as a sorted array."""
    ranked = rank_conditional_rules(conditional_rules).where(F.col("context_type").isin(contexts))
    rule = F.struct("rule_rank", "condition_field", "condition_operator", "condition_value", "context_data")
    aggs = [F.array_sort(F.collect_list(F.when(F.col("context_type") == c, rule))).alias(f"cond_{c}")
            for c in contexts]
    return ranked.groupBy("relation_key").agg(*aggs)


def app_id_for(relation: Column, spec: MigrationSpec) -> Column:
    """The configured app id of the relation's schema (ignoring case), else NULL."""
    schema = F.lower(relation_schema(relation))
    expr = F.lit(None).cast("string")
    for name, value in sorted(spec.app_ids.items(), reverse=True):
        expr = F.when(schema == F.lit(name.lower()), F.lit(value)).otherwise(expr)
    return expr


def relation_plan(relations: DataFrame, rules: RuleTables, spec: MigrationSpec,
                  inline: DataFrame | None = None) -> DataFrame:
    """Everything the final stage needs per relation, one row per relation.

    Columns: source_relation, relation_rank (dedupe precedence of the
    relation's winning rule, 1 best), rule_event, rule_pattern, rule_priority,
    mapped_app_id, and per rule context ``static_<c>``, ``cond_<c>`` (ranked
    rule array) and ``inline_<c>``; plus ``static_<c>`` for column contexts
    whose static rules override them.  Small by construction: its size is the
    number of selected relations.
    """
    rule_ctx = spec.rule_contexts
    static_ctx = rule_ctx + [c for c in spec.column_custom_contexts]
    best = match_event_rules(relations, rules.event_rules)
    rank_w = Window.orderBy(
        F.coalesce(F.col("priority"), F.lit(NO_PRIORITY)).asc(),
        F.col("source_pattern").asc_nulls_last(),
        F.col("snowplow_event").asc_nulls_last(),
        F.col("source_relation").asc())
    plan = best.select(
        "source_relation",
        F.row_number().over(rank_w).cast("int").alias("relation_rank"),
        F.col("snowplow_event").alias("rule_event"),
        F.col("source_pattern").alias("rule_pattern"),
        F.col("priority").alias("rule_priority"),
        app_id_for(F.col("source_relation"), spec).alias("mapped_app_id"))
    statics = static_payloads(rules.static_rules, static_ctx).withColumnRenamed("relation_key", "source_relation")
    conds = conditional_rule_arrays(rules.conditional_rules, rule_ctx).withColumnRenamed(
        "relation_key", "source_relation")
    plan = (plan.join(F.broadcast(statics), "source_relation", "left")
                .join(F.broadcast(conds), "source_relation", "left"))
    for c in rule_ctx:
        plan = plan.withColumn(f"cond_{c}", F.coalesce(F.col(f"cond_{c}"), F.array().cast(
            conds.schema[f"cond_{c}"].dataType)))
    if inline is not None:
        plan = plan.join(F.broadcast(inline), "source_relation", "left")
    for c in rule_ctx:
        if f"inline_{c}" not in plan.columns:
            plan = plan.withColumn(f"inline_{c}", F.lit(None).cast("string"))
    return with_parsed_payloads(plan, rule_ctx, static_ctx)


def with_parsed_payloads(plan: DataFrame, rule_ctx: list[str], static_ctx: list[str]) -> DataFrame:
    """Parse every payload once per relation: ``<column>_json`` variants and a
    ``payload`` field on each ranked conditional rule.  Text that is not valid
    JSON parses to NULL, so it counts as no payload."""
    for c in static_ctx:
        plan = plan.withColumn(f"static_{c}_json", F.try_parse_json(F.col(f"static_{c}")))
    for c in rule_ctx:
        plan = plan.withColumn(f"inline_{c}_json", F.try_parse_json(F.col(f"inline_{c}")))
        plan = plan.withColumn(f"cond_{c}", F.transform(F.col(f"cond_{c}"), lambda r: F.struct(
            r["rule_rank"].alias("rule_rank"), r["condition_field"].alias("condition_field"),
            r["condition_operator"].alias("condition_operator"), r["condition_value"].alias("condition_value"),
            r["context_data"].alias("context_data"), F.try_parse_json(r["context_data"]).alias("payload"))))
    return plan
