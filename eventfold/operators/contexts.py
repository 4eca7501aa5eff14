"""Context columns of the canonical table.

Four families:

* **standard contexts** (``mobile_context``, ``mobile_application``): the
  object built from columns in the base stage, wrapped with its schema URI
  when it has at least one field;
* **the resource context**: built from columns only when a resource id is
  set, with the brand suffix stripped from its title -- unless an active
  static ``resource`` rule of the relation overrides it;
* **rule contexts** (``ui_element``, ``email_list``): the payload of a
  conditional rule that holds, else the relation's static payload, else an
  optional inline payload, else ``[]``;
* **added contexts**, defined by configuration alone: from columns, untouched by
  rules, or without fields from rules, always by the first one that holds.

All rule inputs arrive on each event row through the broadcast relation plan
(see :func:`eventfold.operators.rules.relation_plan`), so no rule join ever
multiplies event rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventfold.config import MigrationSpec
from eventfold.functions.envelope import envelope, has_fields, replace_field
from eventfold.functions.patterns import sql_like

FIRST_RULE = "first_rule"
GENERAL = "general"

# Fields the first-rule evaluation tests for UI rules, and for email rules.
FIXED_UI_FIELDS = ("podcast_name", "social_channel_navigated_to", "resource_series")
FIXED_EMAIL_FIELD = "mailing_list"
FIXED_NULL_TEST_FIELD = "resource_series"


def _rule_holds_fixed(rule: Column, context: str) -> Column:
    """Fixed field tests of the first-rule evaluation (rule = one ranked rule struct).

    UI rules: an 'IS NULL' rule holds when resource_series is NULL whatever
    field it names; otherwise the named field must be one of the three UI
    fields and equal the value exactly (so 'LIKE' acts as equality).
    Email rules: equality on mailing_list only.  Other contexts: equality on
    the named field among the same UI fields.
    """
    field, op, value = rule["condition_field"], rule["condition_operator"], rule["condition_value"]
    if context == "email_list":
        return F.coalesce((field == FIXED_EMAIL_FIELD) & (F.col(FIXED_EMAIL_FIELD) == value),
                          F.lit(False))
    held = (op == "IS NULL") & F.col(FIXED_NULL_TEST_FIELD).isNull()
    for name in FIXED_UI_FIELDS:
        held = held | ((field == name) & (F.col(name) == value))
    return F.coalesce(held, F.lit(False))


def _field_value(field: Column, columns: list[str]) -> Column:
    """The event's value of the base column named by ``field`` (case ignored), as text."""
    key = F.lower(field)
    expr = F.lit(None).cast("string")
    for name in reversed(columns):
        expr = F.when(key == F.lit(name.lower()), F.col(name).cast("string")).otherwise(expr)
    return expr


def _rule_holds_general(rule: Column, columns: list[str]) -> Column:
    """'=' exact equality, 'LIKE' case-sensitive SQL pattern, 'IS NULL'.

    The field is looked up among the base columns ignoring case; a field that
    is not a base column never holds, and a NULL value fails '=' and 'LIKE'.
    """
    field, op, value = rule["condition_field"], rule["condition_operator"], rule["condition_value"]
    known = F.lower(field).isin([c.lower() for c in columns])
    actual = _field_value(field, columns)
    test = (F.when(op == "=", actual == value)
            .when(op == "LIKE", sql_like(actual, value))
            .when(op == "IS NULL", actual.isNull())
            .otherwise(F.lit(False)))
    return F.coalesce(known & test, F.lit(False))


def conditional_payload(context: str, mode: str, columns: list[str], field: str = "context_data") -> Column:
    """Payload of the conditional rule that fires for this row, or NULL.

    ``first_rule``: only the relation's first-ranked rule of the context is
    tested.  ``general``: the first rule in rank order whose test holds.
    Reads the ranked rule array ``cond_<context>`` from the relation plan;
    ``field`` is ``context_data`` (the text) or ``payload`` (parsed once per
    relation).
    """
    rules = F.col(f"cond_{context}")
    if mode == FIRST_RULE:
        first = F.get(rules, 0)
        return F.when(_rule_holds_fixed(first, context), first[field])
    if mode == GENERAL:
        hits = F.filter(rules, lambda r: _rule_holds_general(r, columns))
        return F.get(hits, 0)[field]
    raise ValueError(f"unknown condition mode {mode!r}")


def rule_context(spec: MigrationSpec, context: str, mode: str, columns: list[str]) -> Column:
    """Conditional payload, else static, else inline, parsed and wrapped; ``[]`` without one.

    A payload that is not valid JSON counts as no payload.  An array payload
    is one item whose data is the whole array.
    """
    payload = F.coalesce(
        conditional_payload(context, mode, columns, field="payload"),
        F.col(f"static_{context}_json"),
        F.col(f"inline_{context}_json"),
    )
    uri = spec.context_schemas.get(context, "")
    return envelope(payload.isNotNull(), uri, payload)


def standard_context(spec: MigrationSpec, context: str) -> Column:
    """``[{schema, data}]`` when the column-built context object has a field, else ``[]``."""
    data = F.col(f"{context}_data")
    return envelope(has_fields(data), spec.context_schemas.get(context, ""), data)


def cleaned_title(title: Column, suffix: str) -> Column:
    """Title as text ('' when missing), every suffix occurrence removed, spaces trimmed."""
    text = F.coalesce(title, F.lit(""))
    if suffix:
        text = F.replace(text, F.lit(suffix), F.lit(""))
    return F.trim(text)


def resource_from_columns(spec: MigrationSpec, context: str | None = None) -> Column:
    """Column-based resource context: only with an id, title cleaned, other fields as typed."""
    context = context or spec.resource_context
    data = F.col(f"{context}_data")
    has_id = F.try_variant_get(data, f"$.{spec.resource_id_field}", "variant").isNotNull()
    title = F.try_variant_get(data, f"$.{spec.resource_title_field}", "string")
    new_data = replace_field(data, spec.resource_title_field, cleaned_title(title, spec.title_suffix))
    return envelope(has_id, spec.context_schemas.get(context, ""), new_data)


def column_custom_context(spec: MigrationSpec, context: str) -> Column:
    """A static rule of the relation overrides the column-built context, uncleaned.

    For the resource context the column fallback is :func:`resource_from_columns`;
    another column-built custom context is wrapped when it has any field.
    """
    static = F.col(f"static_{context}_json")
    uri = spec.context_schemas.get(context, "")
    if context == spec.resource_context:
        fallback = resource_from_columns(spec, context)
    else:
        data = F.col(f"{context}_data")
        fallback = envelope(has_fields(data), uri, data)
    return F.when(static.isNotNull(), envelope(F.lit(True), uri, static)).otherwise(fallback)


def context_column_map(spec: MigrationSpec, mode: str, base_columns: list[str]) -> dict[str, Column]:
    """Context name -> its output column expression (named), in output order."""
    out = {}
    for c in spec.output_contexts:
        if c in spec.standard_contexts or (c in spec.added_contexts and c in spec.context_names):
            col = standard_context(spec, c)
        elif c in spec.added_contexts:
            col = rule_context(spec, c, GENERAL, base_columns)
        elif c in spec.rule_contexts:
            col = rule_context(spec, c, mode, base_columns)
        else:
            col = column_custom_context(spec, c)
        out[c] = col.alias(spec.context_column(c))
    return out


def context_columns(spec: MigrationSpec, mode: str, base_columns: list[str]) -> list[Column]:
    """All context columns of the canonical table, in output order, named."""
    return list(context_column_map(spec, mode, base_columns).values())
