"""Self-describing context envelopes and JSON objects built from columns.

A context column of the canonical table is ``array<struct<schema, data>>``
holding either no item or exactly one ``{schema: <URI>, data: <object>}``;
it is never NULL.  ``data`` is a variant so each source keeps its JSON types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventfold.config import CONTEXT_ARRAY_TYPE

def empty_contexts() -> Column:
    """A typed empty context array."""
    return F.array().cast(CONTEXT_ARRAY_TYPE)


def envelope(condition: Column, schema_uri: str | Column, data: Column) -> Column:
    """``[{schema, data}]`` when ``condition`` holds, else ``[]``."""
    uri = schema_uri if isinstance(schema_uri, Column) else F.lit(schema_uri)
    item = F.struct(uri.cast("string").alias("schema"), data.alias("data"))
    return F.when(condition, F.array(item)).otherwise(empty_contexts())


def object_from_fields(fields: dict[str, Column]) -> Column:
    """A variant object of the non-NULL fields (absent and NULL fields left out).

    An empty ``fields`` gives ``{}``.
    """
    if not fields:
        return F.parse_json(F.lit("{}"))
    pairs = []
    for name, value in fields.items():
        pairs += [F.lit(name), value]
    return F.to_variant_object(F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull()))


def _field_map(obj: Column) -> Column:
    return F.try_variant_get(obj, "$", "map<string,variant>")


def has_fields(obj: Column) -> Column:
    """True when a variant object holds at least one field (NULL counts as empty)."""
    return F.coalesce(F.size(_field_map(obj)) > 0, F.lit(False))


def replace_field(obj: Column, name: str, value: Column) -> Column:
    """The object with field ``name`` set to ``value`` (added when missing)."""
    kept = F.map_filter(_field_map(obj), lambda k, v: k != F.lit(name))
    return F.to_variant_object(F.map_concat(kept, F.create_map(F.lit(name), value.cast("variant"))))


def has_context(contexts: Column) -> Column:
    """True when a context column is not ``[]``."""
    return F.coalesce(F.size(contexts) > 0, F.lit(False))


def first_item_schema(contexts: Column) -> Column:
    """Schema URI of the first item, NULL for ``[]``."""
    return F.get(contexts, 0).getField("schema")


def payload_json_text(contexts: Column) -> Column:
    """The first item's data as JSON text with sorted keys and no spaces."""
    return F.to_json(F.get(contexts, 0).getField("data"))
