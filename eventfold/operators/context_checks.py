"""Checks of attached contexts against the fields that their schemas allow.

The loading target rejects an event with an invalid context, so problems have to
be known before.  Every event's contexts are checked on their own, with built-in
functions; only counts of the problems found are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.config import MigrationSpec

TEXT = "text"
WHOLE_NUMBER = "whole number"


@dataclass(frozen=True)
class ContextField:
    """A field of a context's schema and the JSON types that its value can have."""

    required: bool = False
    types: tuple[str, ...] = (TEXT,)


CONTEXT_FIELDS = {
    "mobile_context": {"osType": ContextField(True), "osVersion": ContextField(True),
                       "deviceManufacturer": ContextField(True), "deviceModel": ContextField(True),
                       "carrier": ContextField()},
    "mobile_application": {"version": ContextField(True), "build": ContextField(True)},
    "ui_element": {"name": ContextField(True), "action": ContextField()},
    "email_list": {"id": ContextField(True, (WHOLE_NUMBER,)), "name": ContextField(True)},
    "resource": {"resource_id": ContextField(True, (TEXT, WHOLE_NUMBER)), "resource_title": ContextField(True)},
}


def _problem(field: Column, problem: Column) -> Column:
    return F.struct(field.cast("string").alias("field"), problem.cast("string").alias("problem"))


def _field_problem(value: Column, field: ContextField) -> Column:
    """'missing', 'type' or NULL for one field's value."""
    found = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    patterns = {TEXT: "STRING", WHOLE_NUMBER: r"BIGINT|DECIMAL\(\d+,0\)"}
    fits = found.rlike(f"^({'|'.join(patterns[t] for t in field.types)})$")
    return F.when(found == "VOID", F.lit("missing" if field.required else None)).when(~fits, F.lit("type"))


def object_problems(item: Column, fields: dict[str, ContextField]) -> Column:
    """(field, problem) for everything wrong with one variant that should be an object of these fields."""
    is_object = F.coalesce(F.schema_of_variant(item).startswith("OBJECT<"), F.lit(False))
    values = F.try_variant_get(item, "$", "map<string,variant>")
    listed = F.array(*[_problem(F.lit(name), _field_problem(F.try_element_at(values, F.lit(name)), field))
                       for name, field in fields.items()])
    others = F.filter(F.map_keys(values), lambda name: ~name.isin(*fields))
    return F.when(is_object, F.concat(F.filter(listed, lambda p: p["problem"].isNotNull()),
                                      F.transform(others, lambda name: _problem(name, F.lit("unexpected"))))
                  ).otherwise(F.array(_problem(F.lit(None), F.lit("structure"))))


def validate_contexts(events: DataFrame, spec: MigrationSpec, fields=None) -> DataFrame:
    """Events per relation, context, field and problem; no row where all contexts are valid.

    ``fields`` has the allowed fields of each context to check, by default
    ``CONTEXT_FIELDS``.  A context's data is one object or an array of them.  Problems are
    ``missing`` (a required field is absent or null), ``type``, ``unexpected`` (a field that
    isn't listed) and ``structure`` (no object where one should be; its field is NULL).
    An event that shows a problem several times counts once.
    """
    found = []
    for context, allowed in (CONTEXT_FIELDS if fields is None else fields).items():
        data = F.col("_item")["data"]
        is_array = F.coalesce(F.schema_of_variant(data).startswith("ARRAY<"), F.lit(False))
        objects = F.when(is_array, F.try_variant_get(data, "$", "array<variant>")).otherwise(F.array(data))
        # a context column has one item at most, so each event comes once
        items = events.select("source_relation", F.explode(spec.context_column(context)).alias("_item"))
        problems = F.array_distinct(F.flatten(F.transform(objects, lambda o: object_problems(o, allowed))))
        found.append(items.select("source_relation", F.lit(context).alias("context"), F.explode(problems).alias("_p")))
    stacked = found[0]
    for more in found[1:]:
        stacked = stacked.unionByName(more)
    return (stacked.groupBy("source_relation", "context", F.col("_p.field").alias("field"),
                            F.col("_p.problem").alias("problem")).agg(F.count(F.lit(1)).alias("events")))
