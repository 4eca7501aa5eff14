"""Base stage: normalise each source table and stack them.

Each source table is mapped to the common target columns in a single
``select``: its aliases are found ignoring case from the table's own schema,
each alias is converted to the target type, and the first usable one wins.
Context objects are built the same way, keeping each value's own JSON type.
The per-table selects are then stacked with ``unionByName``.  This stage is
pure projection: no shuffle, no join, and every source row is kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfold.config import MigrationSpec, Target
from eventfold.functions.convert import conversion_failed, convert_to
from eventfold.functions.envelope import object_from_fields
from eventfold.operators.dedupe import content_hash
from eventfold.sources.sinks import utc_timestamp


#: Targets without which an event can't be loaded.
REQUIRED_TARGETS = ("event_id", "collector_tstamp", "derived_tstamp")


def _columns_by_lower_name(df: DataFrame) -> dict[str, T.StructField]:
    fields: dict[str, T.StructField] = {}
    for f in df.schema.fields:
        fields.setdefault(f.name.lower(), f)
    return fields


def _quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def present_aliases(df: DataFrame, target: Target) -> list[tuple[str, T.StructField]]:
    """Aliases of ``target`` that ``df`` has, in precedence order, with their fields."""
    cols = _columns_by_lower_name(df)
    return [(a.source, cols[a.source.lower()]) for a in target.aliases if a.source.lower() in cols]


def target_value(df: DataFrame, target: Target) -> Column:
    """First alias that is present, non-NULL and converts to the target type."""
    values = [convert_to(_quoted(f.name), f.dataType, target.type_name)
              for _, f in present_aliases(df, target)]
    if not values:
        return F.lit(None).cast(target.spark_type)
    return values[0] if len(values) == 1 else F.coalesce(*values)


def context_object(df: DataFrame, spec: MigrationSpec, context: str) -> Column:
    """The ``<context>_data`` variant object: present fields only, ``{}`` when none."""
    fields = {}
    for f in spec.context(context).fields:
        values = [convert_to(_quoted(c.name), c.dataType, "json") for _, c in present_aliases(df, f)]
        if values:
            fields[f.name] = values[0] if len(values) == 1 else F.coalesce(*values)
    return object_from_fields(fields)


def load_problems(df: DataFrame, spec: MigrationSpec) -> Column:
    """Target columns that make a source row unfit for loading, in ascending order.

    A required target without a value, or any target whose aliases hold a value that
    can't be converted, with none that can.
    """
    problems = []
    for t in spec.targets:
        missing = target_value(df, t).isNull()
        if t.name not in REQUIRED_TARGETS:
            if t.type_name == "string":
                continue  # every value has a text
            given = [_quoted(f.name).isNotNull() for _, f in present_aliases(df, t)]
            missing = missing & reduce(Column.__or__, given, F.lit(False))
        problems.append(F.when(missing, F.lit(t.name)))
    return F.array_sort(F.array_compact(F.array(*problems)))


def normalize_source(df: DataFrame, relation: str | Column, spec: MigrationSpec,
                     passthrough: dict[str, T.DataType] | None = None, problems: bool = False) -> DataFrame:
    """Map one raw source table to the base schema.

    ``relation`` is the table's tag, or the column that holds each row's.
    ``problems`` adds :func:`load_problems` as the column ``reasons``.
    ``passthrough`` (name -> type) adds the 'all columns' mode columns: each is
    the table's own column cast to the given type, or NULL when it lacks it.
    """
    cols = [F.lit(relation).alias("source_relation")]
    cols += [target_value(df, t).alias(t.name) for t in spec.targets]
    cols += [context_object(df, spec, c).alias(f"{c}_data") for c in spec.context_names]
    if passthrough:
        own = _columns_by_lower_name(df)
        for name, dtype in passthrough.items():
            col = _quoted(own[name].name).cast(dtype) if name in own else F.lit(None).cast(dtype)
            cols.append(col.alias(name))
    if problems:
        cols.append(load_problems(df, spec).alias("reasons"))
    return df.select(*cols)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` by name, as a balanced tree so wide unions plan quickly."""
    if not frames:
        raise ValueError("nothing to union")
    while len(frames) > 1:
        frames = [frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames) else frames[i]
                  for i in range(0, len(frames), 2)]
    return frames[0]


def passthrough_schema(sources: list[DataFrame], spec: MigrationSpec) -> dict[str, T.DataType]:
    """Source columns that are neither aliases nor target names, with one type each.

    Names are lower-cased and listed in the order the tables first show them;
    a name whose type differs between tables becomes string.
    """
    handled = spec.all_aliases() | spec.all_target_names() | {f"{c}_data" for c in spec.context_names}
    handled.add("source_relation")
    found: dict[str, T.DataType] = {}
    for df in sources:
        for name, f in _columns_by_lower_name(df).items():
            if name in handled:
                continue
            if name in found and found[name] != f.dataType:
                found[name] = T.StringType()
            else:
                found.setdefault(name, f.dataType)
    return found


def build_base(sources: dict[str, DataFrame], spec: MigrationSpec, *, passthrough: bool = False,
               row_limit: int | None = None, time_range=None, archive: DataFrame | None = None,
               problems: bool = False) -> DataFrame:
    """Normalise every selected source and stack them (the whole base stage).

    ``archive`` holds rows of further relations, named in ``source_relation``.

    ``row_limit`` takes at most that many rows from each table before the
    union (development runs), those with the lowest hash, so that every run takes
    the same ones.  ``time_range`` = (start, end) keeps rows with
    ``start <= derived_tstamp < end``.
    """
    tables = list(sources.items())
    if archive is not None:
        tables.append((F.col("source_relation"), archive))
    extra = passthrough_schema([df for _, df in tables], spec) if passthrough else None
    frames = []
    for relation, df in tables:
        if row_limit is not None:
            df = df.orderBy(content_hash(df)).limit(int(row_limit))
        frames.append(normalize_source(df, relation, spec, extra, problems))
    base = union_all(frames)
    if time_range is not None:
        start, end = time_range
        ts = F.col("derived_tstamp")
        base = base.where((ts >= utc_timestamp(start)) & (ts < utc_timestamp(end)))
    return base
