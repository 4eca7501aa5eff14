"""Source declarations, relation tags and source selection.

A *source table* is one raw event table as the collector's loader lands it,
named ``<schema>_<name>`` (``web_cta_click``).  Its *relation tag* is the
lower-case ``<schema>.<name>`` (``web.cta_click``): the schema is the text
before the first underscore.  Every rule is keyed on the tag.

Tables are stored as Parquet datasets ``<root>/<table>.parquet``.  The list of
declared tables plays the role of a source declaration file: the migration
reads exactly these, with each table's own schema.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.config import MigrationSpec
from eventfold.functions.patterns import relation_schema

# The raw event tables of the clickstream landing area.
DEFAULT_SOURCE_TABLES = (
    "web_pages",
    "web_tracks",
    "web_cta_click",
    "web_email_submit",
    "ios_screens",
    "android_app_error",
    "server_identifies",
)

# Rule and configuration tables that steer the migration.
RULE_TABLES = ("event_rules", "static_context_rules", "conditional_context_rules")
CONFIG_TABLES = ("column_aliases", "migration_settings")


def relation_tag(table_name: str) -> str:
    """``web_cta_click`` -> ``web.cta_click``; no underscore keeps the name."""
    schema, sep, rest = table_name.partition("_")
    return f"{schema}.{rest}".lower() if sep else table_name.lower()


@dataclass(frozen=True)
class SourceTable:
    """A declared source table and its relation tag."""

    table: str
    path: str
    relation: str

    @property
    def schema_name(self) -> str:
        return self.relation.split(".", 1)[0]


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def declared_sources(root: str, tables=DEFAULT_SOURCE_TABLES) -> list[SourceTable]:
    """The declared tables, each a table name or a pair (schema, name).

    A pair ``("listen_ios", "screens")`` declares the table ``listen_ios_screens``
    as the relation ``listen_ios.screens``, for schemas that hold an underscore.
    """
    out = []
    for t in tables:
        name, relation = (t, relation_tag(t)) if isinstance(t, str) else ("_".join(t), ".".join(t).lower())
        out.append(SourceTable(name, table_path(root, name), relation))
    return out


def select_sources(sources: list[SourceTable], include=(), exclude=(), required: bool = True) -> list[SourceTable]:
    """Choose the relations a run reads.

    An entry is a schema (``web``) or a relation (``web.cta_click``); case is
    ignored on both sides.  A non-empty include list wins and the exclude list
    is then ignored; otherwise every relation not excluded is kept.  Selecting
    nothing is an error, unless ``required`` is off.  Selection happens before
    any scan, so unselected tables are never read.
    """
    inc = {e.strip().lower() for e in include or ()}
    exc = {e.strip().lower() for e in exclude or ()}

    def named(src: SourceTable, names: set[str]) -> bool:
        return src.relation in names or src.schema_name in names

    if inc:
        chosen = [s for s in sources if named(s, inc)]
    else:
        chosen = [s for s in sources if not named(s, exc)]
    if required and not chosen:
        raise ValueError(f"no source relation selected (include={sorted(inc)}, exclude={sorted(exc)})")
    return chosen


def archived_calls(archive: DataFrame, include=(), exclude=()) -> DataFrame:
    """Rows of a shared archive, tagged with the relation that each row names itself.

    An archive holds the calls of many apps in one table; ``source_schema`` and
    ``source_table`` say which relation a row belongs to.  The schema is all text
    before the tag's first '.', underscores included.  ``include`` and ``exclude``
    choose relations or schemas as in :func:`select_sources`, as a filter on the rows.
    """
    tag = F.lower(F.concat("source_schema", F.lit("."), "source_table"))
    rows = archive.withColumn("source_relation", tag).drop("source_schema", "source_table")
    names = [e.strip().lower() for e in include or exclude or ()]
    if not names:
        return rows
    named = F.col("source_relation").isin(names) | relation_schema(F.col("source_relation")).isin(names)
    named = F.coalesce(named, F.lit(False))
    return rows.where(named if include else ~named)


def read_sources(spark: SparkSession, sources: list[SourceTable]) -> dict[str, DataFrame]:
    """Scan each selected table with its own schema, keyed by relation tag."""
    return {s.relation: spark.read.parquet(s.path) for s in sources}


@dataclass(frozen=True)
class RuleTables:
    """The three rule tables, as DataFrames (read lazily, never collected whole)."""

    event_rules: DataFrame
    static_rules: DataFrame
    conditional_rules: DataFrame

    def with_event_rules(self, event_rules: DataFrame) -> "RuleTables":
        return RuleTables(event_rules, self.static_rules, self.conditional_rules)


def load_rules(spark: SparkSession, root: str, event_rules=("event_rules",)) -> RuleTables:
    """The rule tables under ``root``; several tables of event rules act as one."""
    cond = spark.read.parquet(table_path(root, "conditional_context_rules"))
    if "rule_order" not in cond.columns:
        cond = cond.withColumn("rule_order", F.lit(None).cast("int"))
    return RuleTables(
        reduce(DataFrame.unionByName, [spark.read.parquet(table_path(root, name)) for name in event_rules]),
        spark.read.parquet(table_path(root, "static_context_rules")),
        cond,
    )


def load_spec(spark: SparkSession, root: str) -> MigrationSpec:
    return MigrationSpec.from_tables(
        spark.read.parquet(table_path(root, "column_aliases")),
        spark.read.parquet(table_path(root, "migration_settings")),
    )
