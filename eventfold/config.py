"""Migration configuration: the column map, context definitions and settings.

The configuration lives in two small tables:

* ``column_aliases`` (target_column, source_column, position, target_type,
  context_name): with ``context_name`` NULL a row names one source alias of a
  canonical target column; with ``context_name`` set it names one alias of a
  field of that context object.
* ``migration_settings`` (setting, name, value): app ids per source schema,
  schema URIs and kinds of contexts, the vendor prefix of custom context
  columns and the brand suffix stripped from resource titles.

Both tables are configuration, not event data: they stay the same size
however many events are migrated, and they decide the *shape* of the plan
(which columns exist, which aliases are coalesced).  They are therefore read
once on the driver, behind a row-count guard, and turned into a frozen
:class:`MigrationSpec` from which every operator builds its expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Guard for reading configuration tables on the driver.  A column map or a
# settings table larger than this is not configuration any more.
MAX_CONFIG_ROWS = 100_000

# Canonical order of the target columns in the base table; targets not listed
# here follow in alphabetical order.
TARGET_ORDER = [
    "app_id", "domain_userid", "event_id", "user_id", "collector_tstamp",
    "br_lang", "br_cookies", "derived_tstamp", "dvce_created_tstamp",
    "dvce_screenheight", "dvce_screenwidth", "dvce_sent_tstamp", "event",
    "event_vendor", "name_tracker", "os_timezone", "page_urlquery",
    "user_ipaddress", "useragent", "v_tracker", "mkt_content", "mkt_medium",
    "mkt_name", "mkt_term", "mkt_source", "mkt_campaign", "page_title",
    "page_urlpath", "page_referrer", "page_url", "event_name", "podcast_name",
    "mailing_list", "social_channel_navigated_to", "resource_series",
]

# Canonical order of contexts (standard ones first, then the custom ones);
# contexts not listed here follow in alphabetical order.
CONTEXT_ORDER = ["mobile_context", "mobile_application", "ui_element", "email_list", "resource"]

# Scalar columns of the canonical event table, in output order, before the
# context columns.  app_id and the three event-name columns are derived.
FINAL_SCALAR_COLUMNS = [
    "event_id", "user_id", "domain_userid", "collector_tstamp", "derived_tstamp",
    "dvce_created_tstamp", "dvce_sent_tstamp", "user_ipaddress", "useragent",
    "page_url", "page_title", "page_referrer", "page_urlpath", "os_timezone",
    "br_lang", "br_cookies", "dvce_screenwidth", "dvce_screenheight",
    "event_vendor", "name_tracker", "v_tracker", "mkt_content", "mkt_medium",
    "mkt_name", "mkt_term", "mkt_source", "mkt_campaign",
]
DERIVED_COLUMNS = ["app_id", "original_event_name", "event_name", "event"]

# Prefix of the standard (tracker-defined) context columns.
STANDARD_VENDOR = "com_snowplowanalytics"

SPARK_TYPES = {
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "json": T.VariantType(),
}

CONTEXT_ARRAY_TYPE = T.ArrayType(
    T.StructType([T.StructField("schema", T.StringType()), T.StructField("data", T.VariantType())])
)


@dataclass(frozen=True)
class Alias:
    """One source column that may feed a target, with its precedence."""

    source: str
    position: int


@dataclass(frozen=True)
class Target:
    """A canonical target column and its aliases in precedence order."""

    name: str
    type_name: str
    aliases: tuple[Alias, ...]

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.type_name]


@dataclass(frozen=True)
class ContextDef:
    """A context object built from columns: field name to aliases."""

    name: str
    fields: tuple[Target, ...]


@dataclass(frozen=True)
class CustomContext:
    """A context added to a migration by configuration alone.

    ``fields`` maps each field to its source columns, the preferred one first.
    Without fields, the payload comes from the rules of exactly this context type.
    """

    name: str
    schema_uri: str
    fields: dict[str, tuple[str, ...]] = field(default_factory=dict)


@dataclass(frozen=True)
class MigrationSpec:
    """Everything the migration needs to know that is not event data."""

    targets: tuple[Target, ...]
    contexts: tuple[ContextDef, ...]
    app_ids: dict[str, str] = field(default_factory=dict)
    context_schemas: dict[str, str] = field(default_factory=dict)
    context_kinds: dict[str, str] = field(default_factory=dict)
    vendor: str = "com_example"
    title_suffix: str = ""
    # Context holding a catalogue item: emitted only when its id field is set,
    # with the brand suffix removed from its title field.
    resource_context: str = "resource"
    resource_id_field: str = "resource_id"
    resource_title_field: str = "resource_title"
    # Contexts added with :meth:`with_contexts`, in that order.
    added_contexts: tuple[str, ...] = ()

    def with_contexts(self, contexts: list[CustomContext]) -> MigrationSpec:
        """The same migration with further custom contexts, whose columns follow the others."""
        known = [*self.context_kinds, *self.context_names]
        for c in contexts:
            if c.name in known:
                raise ValueError(f"context {c.name!r} is defined twice")
            known.append(c.name)
        built = tuple(ContextDef(c.name, tuple(
            Target(name, "json", tuple(Alias(s, i) for i, s in enumerate(columns, 1)))
            for name, columns in c.fields.items())) for c in contexts if c.fields)
        return replace(self, contexts=self.contexts + built,
                       context_schemas=self.context_schemas | {c.name: c.schema_uri for c in contexts},
                       context_kinds=self.context_kinds | {c.name: "custom" for c in contexts},
                       added_contexts=self.added_contexts + tuple(c.name for c in contexts))

    # ---- derived views -------------------------------------------------
    @property
    def target_names(self) -> list[str]:
        return [t.name for t in self.targets]

    def target(self, name: str) -> Target:
        for t in self.targets:
            if t.name == name:
                return t
        raise KeyError(name)

    @property
    def context_names(self) -> list[str]:
        return [c.name for c in self.contexts]

    def context(self, name: str) -> ContextDef:
        for c in self.contexts:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def standard_contexts(self) -> list[str]:
        """Column-built contexts of kind 'standard', in canonical order."""
        return [c for c in self.context_names if self.context_kinds.get(c) == "standard"]

    @property
    def column_custom_contexts(self) -> list[str]:
        """Column-built contexts that are not standard (the resource context)."""
        return [c for c in self.context_names if self.context_kinds.get(c) != "standard"]

    @property
    def rule_contexts(self) -> list[str]:
        """Custom contexts that have a schema URI but no column definition.

        Their payloads come from the static and conditional rule tables.
        """
        names = [
            n for n, kind in self.context_kinds.items()
            if kind == "custom" and n not in self.context_names
        ]
        return _ordered(names, CONTEXT_ORDER)

    def context_column(self, context: str) -> str:
        """Output column name of a context: vendor prefix, name and version 1."""
        vendor = STANDARD_VENDOR if self.context_kinds.get(context) == "standard" else self.vendor
        return f"contexts_{vendor}_{context}_1".lower()

    @property
    def output_contexts(self) -> list[str]:
        """Contexts of the canonical table in output order."""
        custom = _ordered(set(self.rule_contexts + self.column_custom_contexts) - set(self.added_contexts), CONTEXT_ORDER)
        return self.standard_contexts + custom + list(self.added_contexts)

    @property
    def final_columns(self) -> list[str]:
        return (FINAL_SCALAR_COLUMNS + DERIVED_COLUMNS
                + [self.context_column(c) for c in self.output_contexts] + ["source_relation"])

    @property
    def base_columns(self) -> list[str]:
        return ["source_relation"] + self.target_names + [f"{c}_data" for c in self.context_names]

    def all_aliases(self) -> set[str]:
        """Every configured source column name, lower-cased, context fields included."""
        names = {a.source.lower() for t in self.targets for a in t.aliases}
        names |= {a.source.lower() for c in self.contexts for f in c.fields for a in f.aliases}
        return names

    def all_target_names(self) -> set[str]:
        """Every target column and context field name, lower-cased."""
        names = {t.name.lower() for t in self.targets}
        names |= {f.name.lower() for c in self.contexts for f in c.fields}
        return names

    # ---- construction --------------------------------------------------
    @classmethod
    def from_tables(cls, column_aliases: DataFrame, settings: DataFrame) -> "MigrationSpec":
        """Read the two configuration tables into a spec (driver side, guarded)."""
        alias_rows = _bounded_collect(column_aliases.dropDuplicates(
            ["context_name", "position", "target_column"]), "column_aliases")
        setting_rows = _bounded_collect(settings.dropDuplicates(["setting", "name"]), "migration_settings")
        return cls.from_rows([r.asDict() for r in alias_rows], [r.asDict() for r in setting_rows])

    @classmethod
    def from_rows(cls, alias_rows: list[dict], setting_rows: list[dict]) -> "MigrationSpec":
        scalar: dict[str, list[tuple[int, str, str]]] = {}
        ctx: dict[str, dict[str, list[tuple[int, str, str]]]] = {}
        for r in alias_rows:
            item = (int(r["position"]), r["source_column"], r["target_type"].lower())
            if r.get("context_name") is None:
                scalar.setdefault(r["target_column"], []).append(item)
            else:
                ctx.setdefault(r["context_name"], {}).setdefault(r["target_column"], []).append(item)

        def make_target(name: str, items: list[tuple[int, str, str]]) -> Target:
            items = sorted(items)
            type_name = items[0][2]
            if type_name not in SPARK_TYPES:
                raise ValueError(f"unknown target_type {type_name!r} for {name}")
            return Target(name, type_name, tuple(Alias(s, p) for p, s, _ in items))

        targets = tuple(make_target(n, scalar[n]) for n in _ordered(scalar, TARGET_ORDER))
        contexts = tuple(
            ContextDef(c, tuple(make_target(f, items) for f, items in sorted(ctx[c].items())))
            for c in _ordered(ctx, CONTEXT_ORDER)
        )
        app_ids, schemas, kinds = {}, {}, {}
        vendor, suffix = "com_example", ""
        for r in setting_rows:
            setting, name, value = r["setting"], r["name"], r["value"]
            if setting == "app_id":
                app_ids[name.lower()] = value
            elif setting == "context_schema":
                schemas[name] = value
            elif setting == "context_kind":
                kinds[name] = value.lower()
            elif setting == "vendor":
                vendor = value
            elif setting == "title_suffix":
                suffix = value
        return cls(targets=targets, contexts=contexts, app_ids=app_ids, context_schemas=schemas,
                   context_kinds=kinds, vendor=vendor, title_suffix=suffix)


def _ordered(names, canonical: list[str]) -> list[str]:
    names = set(names)
    head = [n for n in canonical if n in names]
    return head + sorted(names - set(head))


def _bounded_collect(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is not a configuration table")
    return rows
