"""DuckDB SQL stating what some queries return, over the tables as views.

The rule queries are stated in full.  The volume, classification and
context reports are stated over an independent SQL deduplication
(``canonical_names.sql``) that keeps only the columns these reports read,
and an SQL statement of the first-rule context evaluation
(``rule_contexts.sql``).  Queries that return variant columns have no
entry; they are compared in the Spark tests.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (_SQL / name).read_text()


WINNING_RULES = _read("winning_rules.sql")
CANONICAL_NAMES = WINNING_RULES + ",\n" + _read("canonical_names.sql")
RULE_CONTEXTS = CANONICAL_NAMES + ",\n" + _read("rule_contexts.sql")

MATCH_EVENT_RULES = WINNING_RULES + """
SELECT r.source_relation, h.snowplow_event, h.source_pattern, h.priority
FROM rels r LEFT JOIN hits h ON h.source_relation = r.source_relation AND h.rule_rank = 1
"""

REPORT_RULE_CONFLICTS = WINNING_RULES + """
SELECT source_relation, rule_rank, snowplow_event, source_pattern, priority FROM hits
"""

RANK_CONDITIONAL_RULES = """
SELECT lower(table_schema || '.' || table_name) AS relation_key, context_type,
       CAST(row_number() OVER (PARTITION BY lower(table_schema || '.' || table_name), context_type
            ORDER BY rule_order NULLS LAST, condition_field NULLS LAST, condition_value NULLS LAST,
                     context_data NULLS LAST, condition_operator NULLS LAST) AS INTEGER) AS rule_rank,
       condition_field, condition_operator, condition_value, context_data
FROM conditional_context_rules WHERE is_active IS TRUE
"""

ATTACH_STATIC_CONTEXTS = """
WITH rels(source_relation) AS (
    VALUES ('web.pages'), ('web.tracks'), ('web.cta_click'), ('web.email_submit'),
           ('ios.screens'), ('android.app_error'), ('server.identifies')
),
s AS (
    SELECT lower(table_schema || '.' || table_name) AS relation_key, context_type, context_data
    FROM static_context_rules WHERE is_active IS TRUE
)
SELECT r.source_relation,
       min(context_data) FILTER (WHERE context_type = 'ui_element') AS static_ui_element,
       min(context_data) FILTER (WHERE context_type = 'email_list') AS static_email_list,
       min(context_data) FILTER (WHERE context_type = 'resource') AS static_resource
FROM rels r LEFT JOIN s ON s.relation_key = r.source_relation
GROUP BY r.source_relation
"""

SELECT_SOURCES = """
SELECT source_relation FROM (VALUES ('web.pages'), ('web.tracks'), ('web.cta_click'), ('web.email_submit'),
       ('ios.screens'), ('android.app_error'), ('server.identifies')) AS t(source_relation)
"""

REPORT_CLASSIFICATION = CANONICAL_NAMES + """
SELECT source_relation, original_event_name, event, count(*) AS event_count
FROM canonical GROUP BY ALL ORDER BY source_relation, original_event_name
"""

REPORT_TOP_EVENTS = CANONICAL_NAMES + """
SELECT source_relation, original_event_name, event, count(*) AS event_count
FROM canonical GROUP BY ALL ORDER BY event_count DESC, source_relation, original_event_name, event
"""

RECONCILE_COUNTS = CANONICAL_NAMES + """,
b AS (SELECT source_relation, count(*) AS base_rows, count(DISTINCT event_id) AS base_distinct_ids,
             count(*) FILTER (WHERE event_id IS NULL) AS base_null_ids FROM base GROUP BY 1),
f AS (SELECT source_relation, count(*) AS final_rows FROM canonical GROUP BY 1)
SELECT coalesce(b.source_relation, f.source_relation) AS source_relation,
       coalesce(base_rows, 0) AS base_rows, coalesce(base_distinct_ids, 0) AS base_distinct_ids,
       coalesce(base_null_ids, 0) AS base_null_ids, coalesce(final_rows, 0) AS final_rows,
       coalesce(base_rows, 0) - coalesce(final_rows, 0) AS rows_removed
FROM b FULL OUTER JOIN f ON b.source_relation IS NOT DISTINCT FROM f.source_relation
"""

REPORT_SOURCE_VOLUME = CANONICAL_NAMES + """
SELECT split_part(source_relation, '.', 1) AS source_schema, count(*) AS row_count,
       min(derived_tstamp) AS earliest_event, max(derived_tstamp) AS latest_event
FROM canonical GROUP BY 1 ORDER BY row_count DESC, source_schema
"""

REPORT_SCALE = CANONICAL_NAMES + """
SELECT 'Current Scale' AS scale_level, count(*) AS total_rows,
       count(DISTINCT source_relation) AS unique_sources,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS measured_at
FROM canonical
"""

REPORT_HEALTH = CANONICAL_NAMES + """
SELECT 'Production Migration' AS status, count(*) AS total_events,
       count(DISTINCT CAST(derived_tstamp AT TIME ZONE 'UTC' AS DATE)) AS days_of_data,
       min(derived_tstamp) AS earliest_event, max(derived_tstamp) AS latest_event,
       count(DISTINCT source_relation) AS total_sources,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS check_time
FROM canonical
"""

REPORT_DAILY_QUALITY = CANONICAL_NAMES + """
SELECT timezone('UTC', date_trunc('day', derived_tstamp AT TIME ZONE 'UTC')) AS event_date,
       count(*) AS daily_events, count(DISTINCT source_relation) AS unique_sources_per_day,
       count(*) FILTER (WHERE event_id IS NULL) AS null_event_ids
FROM canonical
WHERE derived_tstamp >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
GROUP BY 1 ORDER BY event_date DESC LIMIT 30
"""

REPORT_EVENT_TIME_ANOMALIES = CANONICAL_NAMES + """
SELECT source_relation, count(*) AS events,
       count(*) FILTER (WHERE derived_tstamp IS NULL) AS null_time,
       count(*) FILTER (WHERE derived_tstamp < TIMESTAMPTZ '2023-01-01 00:00:00+00') AS before_span,
       count(*) FILTER (WHERE epoch_us(derived_tstamp) - epoch_us(collector_tstamp) > 86400000000) AS after_receipt,
       count(*) FILTER (WHERE derived_tstamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00') AS future_of_span
FROM canonical GROUP BY 1
"""

REPORT_ARRIVAL_DELAY = CANONICAL_NAMES + """,
d AS (SELECT source_relation, epoch_us(collector_tstamp) - epoch_us(derived_tstamp) AS us FROM canonical)
SELECT source_relation,
       CASE WHEN us IS NULL THEN 'unknown' WHEN us < 0 THEN 'negative'
            WHEN us < 60000000 THEN '<1m' WHEN us < 3600000000 THEN '1m-1h'
            WHEN us < 86400000000 THEN '1h-1d' WHEN us < 604800000000 THEN '1d-7d'
            WHEN us < 2592000000000 THEN '7d-30d' ELSE '>=30d' END AS delay_bucket,
       count(*) AS events
FROM d GROUP BY ALL
"""

REPORT_COMPLETENESS = RULE_CONTEXTS + """
SELECT count(*) AS total_rows, count(event_id) AS has_event_id, count(source_relation) AS has_source_relation,
       count(*) FILTER (WHERE event <> original_event_name) AS reclassified_events,
       count(*) FILTER (WHERE ui_payload IS NOT NULL) AS ui_context_events,
       count(*) FILTER (WHERE email_payload IS NOT NULL) AS email_context_events
FROM with_payloads
"""

REPORT_CONTEXT_COVERAGE = RULE_CONTEXTS + """
SELECT split_part(source_relation, '.', 1) AS source, count(*) AS total_events,
       count(*) FILTER (WHERE ui_payload IS NOT NULL) AS ui_contexts,
       count(*) FILTER (WHERE email_payload IS NOT NULL) AS email_contexts,
       CAST(round(100.0 * count(*) FILTER (WHERE ui_payload IS NOT NULL) / count(*), 2) AS DOUBLE) AS ui_context_pct
FROM with_payloads GROUP BY 1 ORDER BY total_events DESC, source
"""

REPORT_SCHEMA_URIS = RULE_CONTEXTS + """
SELECT DISTINCT CASE WHEN ui_payload IS NOT NULL THEN coalesce(ui_uri, '') END AS ui_schema,
       CASE WHEN email_payload IS NOT NULL THEN coalesce(email_uri, '') END AS email_schema
FROM with_payloads, uris
WHERE ui_payload IS NOT NULL OR email_payload IS NOT NULL
"""

REPORT_CONTEXT_STATUS = RULE_CONTEXTS + """
SELECT source_relation, original_event_name,
       CASE WHEN ui_payload IS NOT NULL THEN 'Has UI Context' ELSE 'No UI Context' END AS ui_status,
       CASE WHEN email_payload IS NOT NULL THEN 'Has Email Context' ELSE 'No Email Context' END AS email_status
FROM with_payloads WHERE source_relation LIKE 'web.%' ORDER BY source_relation
"""

REPORT_UI_PAYLOADS = RULE_CONTEXTS + """
SELECT source_relation, json_extract_string(ui_payload, '$[0].action') AS action,
       json_extract_string(ui_payload, '$[0].name') AS name, CAST(json(ui_payload) AS VARCHAR) AS full_data
FROM with_payloads WHERE ui_payload IS NOT NULL
ORDER BY source_relation NULLS LAST, event_id NULLS LAST LIMIT 10
"""

REPORT_EMAIL_PAYLOADS = RULE_CONTEXTS + """
SELECT source_relation,
       CASE WHEN json_type(email_payload, '$[0].id') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(email_payload, '$[0].id') AS INTEGER) END AS list_id,
       json_extract_string(email_payload, '$[0].name') AS list_name,
       CAST(json(email_payload) AS VARCHAR) AS full_data
FROM with_payloads WHERE email_payload IS NOT NULL
ORDER BY source_relation NULLS LAST, event_id NULLS LAST LIMIT 10
"""

RENAME_EVENTS = CANONICAL_NAMES + """
SELECT b.source_relation, b.event_id, b.event_name AS original_event_name,
       coalesce(w.rule_event, b.event_name) AS event_name
FROM base b JOIN winner w USING (source_relation)
"""

CLASSIFY_EVENT_TYPE = CANONICAL_NAMES + """
SELECT DISTINCT event_name, event FROM canonical
"""

RESOLVE_APP_ID = CANONICAL_NAMES + """,
apps AS (SELECT lower(name) AS schema_name, value FROM migration_settings WHERE setting = 'app_id'),
pairs AS (SELECT DISTINCT source_relation, app_id AS source_app_id FROM base)
SELECT p.source_relation, p.source_app_id, coalesce(a.value, p.source_app_id, 'unknown') AS app_id
FROM pairs p LEFT JOIN apps a ON a.schema_name = lower(split_part(p.source_relation, '.', 1))
"""

REPORT_UNCLASSIFIED_RELATIONS = CANONICAL_NAMES + """
SELECT b.source_relation, count(*) AS base_rows, count(DISTINCT b.event_name) AS distinct_original_names
FROM base b JOIN winner w USING (source_relation)
WHERE w.source_pattern IS NULL
GROUP BY 1
"""

REPORT_DEDUPE_LOSSES = CANONICAL_NAMES + """,
ranked AS (SELECT b.source_relation, b.event_id, w.relation_rank FROM base b JOIN ranked_rel w USING (source_relation)),
winners AS (SELECT event_id, arg_min(source_relation, relation_rank) AS winner_relation FROM ranked GROUP BY event_id),
groups AS (
    SELECT r.source_relation AS loser_relation, w.winner_relation, count(*) AS n,
           count(*) FILTER (WHERE r.source_relation = w.winner_relation) AS same
    FROM ranked r JOIN winners w ON r.event_id IS NOT DISTINCT FROM w.event_id
    GROUP BY 1, 2
),
ids AS (SELECT winner_relation, count(*) AS kept FROM winners GROUP BY 1)
SELECT g.loser_relation, g.winner_relation,
       g.n - CASE WHEN g.loser_relation = g.winner_relation THEN i.kept ELSE 0 END AS rows_removed
FROM groups g JOIN ids i USING (winner_relation)
WHERE g.n - CASE WHEN g.loser_relation = g.winner_relation THEN i.kept ELSE 0 END > 0
"""

REPORT_EVENT_NAME_VARIANTS = CANONICAL_NAMES + """,
v AS (
    SELECT lower(regexp_replace(original_event_name, '^\\s+|\\s+$', '', 'g')) AS norm,
           original_event_name AS variant, count(*) AS rows
    FROM canonical WHERE original_event_name IS NOT NULL GROUP BY 1, 2
)
SELECT norm, variant, rows FROM v
WHERE norm IN (SELECT norm FROM v GROUP BY norm HAVING count(*) >= 2)
"""

SESSIONIZE_EVENTS = CANONICAL_NAMES + """,
ordered AS (
    SELECT event_id, domain_userid, derived_tstamp,
           lag(derived_tstamp) OVER w AS prev, row_number() OVER w AS pos
    FROM canonical
    WHERE domain_userid IS NOT NULL AND derived_tstamp IS NOT NULL
    WINDOW w AS (PARTITION BY domain_userid ORDER BY derived_tstamp, event_id NULLS LAST)
),
flagged AS (
    SELECT *, CASE WHEN prev IS NULL OR derived_tstamp - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
    FROM ordered
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY domain_userid ORDER BY pos) AS session_index FROM flagged
)
SELECT event_id, domain_userid, CAST(session_index AS INTEGER) AS session_index,
       CAST(row_number() OVER (PARTITION BY domain_userid, session_index ORDER BY pos) AS INTEGER) AS event_index
FROM numbered
"""

SOURCE_COLUMNS = """
source_columns AS (
    SELECT 'web.pages' AS source_relation, column_name, column_type FROM (DESCRIBE web_pages)
    UNION ALL SELECT 'web.tracks', column_name, column_type FROM (DESCRIBE web_tracks)
    UNION ALL SELECT 'web.cta_click', column_name, column_type FROM (DESCRIBE web_cta_click)
    UNION ALL SELECT 'web.email_submit', column_name, column_type FROM (DESCRIBE web_email_submit)
    UNION ALL SELECT 'ios.screens', column_name, column_type FROM (DESCRIBE ios_screens)
    UNION ALL SELECT 'android.app_error', column_name, column_type FROM (DESCRIBE android_app_error)
    UNION ALL SELECT 'server.identifies', column_name, column_type FROM (DESCRIBE server_identifies)
),
typed AS (
    SELECT source_relation, lower(column_name) AS column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean'
                ELSE lower(column_type) END AS data_type
    FROM source_columns
)"""

ACTIVE_RULES = """
SELECT 'event' AS rule_kind, source_pattern AS relation_key, snowplow_event, pattern_type,
       CAST(priority AS INTEGER) AS priority, CAST(NULL AS VARCHAR) AS context_type,
       CAST(NULL AS VARCHAR) AS condition_field, CAST(NULL AS VARCHAR) AS condition_operator,
       CAST(NULL AS VARCHAR) AS condition_value, CAST(NULL AS VARCHAR) AS context_data,
       CAST(NULL AS INTEGER) AS rule_order
FROM event_rules WHERE is_active IS TRUE
UNION ALL
SELECT 'static', lower(table_schema || '.' || table_name), NULL, NULL, NULL, context_type,
       NULL, NULL, NULL, context_data, NULL
FROM static_context_rules WHERE is_active IS TRUE
UNION ALL
SELECT 'conditional', lower(table_schema || '.' || table_name), NULL, NULL, NULL, context_type,
       condition_field, condition_operator, condition_value, context_data, CAST(rule_order AS INTEGER)
FROM conditional_context_rules WHERE is_active IS TRUE
"""

PASSTHROUGH_COLUMNS = "WITH" + SOURCE_COLUMNS + """,
handled AS (
    SELECT lower(source_column) AS name FROM column_aliases
    UNION SELECT lower(target_column) FROM column_aliases
    UNION SELECT lower(context_name) || '_data' FROM column_aliases WHERE context_name IS NOT NULL
    UNION SELECT 'source_relation'
)
SELECT column_name, CASE WHEN count(DISTINCT data_type) > 1 THEN 'string' ELSE min(data_type) END AS data_type,
       CAST(count(DISTINCT source_relation) AS INTEGER) AS table_count
FROM typed WHERE column_name NOT IN (SELECT name FROM handled)
GROUP BY column_name
"""

REPORT_UNUSED_ALIASES = "WITH" + SOURCE_COLUMNS + """,
aliases AS (
    SELECT DISTINCT target_column, source_column, context_name,
           lower(source_column) IN (SELECT column_name FROM typed) AS found
    FROM column_aliases
)
SELECT target_column, source_column, context_name,
       NOT bool_or(found) OVER (PARTITION BY target_column, context_name) AS target_unfilled
FROM aliases QUALIFY NOT found
"""

REPORT_CAST_ERRORS = """
WITH typed_text AS (
    SELECT 'screen_width' AS source_column, 'int' AS target_type, screen_width AS v FROM android_app_error
    UNION ALL SELECT 'screen_height', 'int', screen_height FROM android_app_error
    UNION ALL SELECT 'sent_at', 'timestamp', sent_at FROM android_app_error
),
failed AS (
    SELECT source_column, target_type, v FROM typed_text
    WHERE v IS NOT NULL AND CASE target_type
        WHEN 'int' THEN TRY_CAST(round(TRY_CAST(trim(v) AS DECIMAL(38, 10))) AS INTEGER) IS NULL
        ELSE NOT regexp_matches(trim(v),
                 '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}(:?\\d{2})?)$')
             OR TRY_CAST(trim(v) AS TIMESTAMPTZ) IS NULL END
)
SELECT 'android.app_error' AS source_relation, source_column, target_type,
       count(*) AS failed_values, count(DISTINCT v) AS distinct_failed
FROM failed GROUP BY ALL
"""

STITCH_USER_IDENTITIES = CANONICAL_NAMES.replace("WITH rels", "WITH RECURSIVE rels", 1) + """,
edges AS (
    SELECT DISTINCT 'd:' || domain_userid AS a, 'u:' || user_id AS b
    FROM canonical WHERE domain_userid IS NOT NULL AND user_id IS NOT NULL
),
links AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
nodes AS (
    SELECT DISTINCT 'd:' || domain_userid AS node FROM canonical WHERE domain_userid IS NOT NULL
    UNION SELECT a FROM links
),
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, l.b FROM reach r JOIN links l ON l.a = r.other
),
per_node AS (
    SELECT node,
           min(substr(other, 3)) FILTER (WHERE other LIKE 'u:%') AS identity,
           count(*) FILTER (WHERE other LIKE 'd:%') AS component_devices
    FROM reach GROUP BY node
)
SELECT substr(node, 3) AS domain_userid, identity, component_devices
FROM per_node WHERE node LIKE 'd:%'
"""

EVALUATE_CONDITIONS = RULE_CONTEXTS + """
SELECT c.event_id,
       CASE WHEN (cu.condition_operator = 'IS NULL' AND c.resource_series IS NULL)
                 OR (cu.condition_field = 'podcast_name' AND c.podcast_name = cu.condition_value)
                 OR (cu.condition_field = 'social_channel_navigated_to'
                     AND c.social_channel_navigated_to = cu.condition_value)
                 OR (cu.condition_field = 'resource_series' AND c.resource_series = cu.condition_value)
            THEN cu.context_data END AS conditional_ui_element,
       CASE WHEN ce.condition_field = 'mailing_list' AND c.mailing_list = ce.condition_value
            THEN ce.context_data END AS conditional_email_list
FROM canonical c
LEFT JOIN cond cu ON cu.relation_key = c.source_relation AND cu.context_type = 'ui_element' AND cu.rn = 1
LEFT JOIN cond ce ON ce.relation_key = c.source_relation AND ce.context_type = 'email_list' AND ce.rn = 1
"""

EVALUATE_CONDITIONS_GENERAL = RULE_CONTEXTS + """,
tested AS (
    SELECT c.event_id, r.context_type, r.rn, r.context_data,
           CASE lower(r.condition_field)
                WHEN 'podcast_name' THEN c.podcast_name WHEN 'mailing_list' THEN c.mailing_list
                WHEN 'social_channel_navigated_to' THEN c.social_channel_navigated_to
                WHEN 'resource_series' THEN c.resource_series END AS actual,
           lower(r.condition_field) IN ('podcast_name', 'mailing_list', 'social_channel_navigated_to',
                                        'resource_series') AS known,
           r.condition_operator, r.condition_value
    FROM canonical c JOIN cond r ON r.relation_key = c.source_relation
),
first_hits AS (
    SELECT event_id, context_type, arg_min(context_data, rn) AS payload
    FROM tested
    WHERE known AND CASE condition_operator
        WHEN '=' THEN coalesce(actual = condition_value, false)
        WHEN 'LIKE' THEN coalesce(actual LIKE condition_value, false)
        WHEN 'IS NULL' THEN actual IS NULL ELSE false END
    GROUP BY ALL
)
SELECT c.event_id,
       (SELECT payload FROM first_hits h WHERE h.event_id IS NOT DISTINCT FROM c.event_id
                                           AND h.context_type = 'ui_element') AS conditional_ui_element,
       (SELECT payload FROM first_hits h WHERE h.event_id IS NOT DISTINCT FROM c.event_id
                                           AND h.context_type = 'email_list') AS conditional_email_list
FROM canonical c
"""

REPORT_CONTEXT_ACCURACY = RULE_CONTEXTS + """,
allowed AS (
    SELECT lower(table_schema || '.' || table_name) AS relation_key, context_type, json(context_data) AS payload
    FROM static_context_rules WHERE is_active IS TRUE AND json_valid(context_data)
    UNION
    SELECT lower(table_schema || '.' || table_name), context_type, json(context_data)
    FROM conditional_context_rules WHERE is_active IS TRUE AND json_valid(context_data)
),
attached AS (
    SELECT source_relation, 'ui_element' AS context_type, json(ui_payload) AS payload
    FROM with_payloads WHERE ui_payload IS NOT NULL
    UNION ALL
    SELECT source_relation, 'email_list', json(email_payload) FROM with_payloads WHERE email_payload IS NOT NULL
)
SELECT a.source_relation, a.context_type, count(*) AS with_context,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM allowed l WHERE l.relation_key = a.source_relation
                                       AND l.context_type = a.context_type AND l.payload = a.payload)) AS matching,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM allowed l WHERE l.relation_key = a.source_relation
                                       AND l.context_type = a.context_type AND l.payload = a.payload))
            AS DOUBLE) / count(*) AS accuracy
FROM attached a GROUP BY 1, 2
"""

REPORT_ACCEPTANCE = RULE_CONTEXTS + """,
allowed AS (
    SELECT lower(table_schema || '.' || table_name) AS relation_key, context_type, json(context_data) AS payload
    FROM static_context_rules WHERE is_active IS TRUE AND json_valid(context_data)
    UNION
    SELECT lower(table_schema || '.' || table_name), context_type, json(context_data)
    FROM conditional_context_rules WHERE is_active IS TRUE AND json_valid(context_data)
),
judged AS (
    SELECT p.*, w.source_pattern IS NULL AS unclassified,
           ui_payload IS NOT NULL OR email_payload IS NOT NULL AS with_ctx,
           (ui_payload IS NULL OR EXISTS (SELECT 1 FROM allowed l WHERE l.relation_key = p.source_relation
                AND l.context_type = 'ui_element' AND l.payload = json(p.ui_payload)))
           AND (email_payload IS NULL OR EXISTS (SELECT 1 FROM allowed l WHERE l.relation_key = p.source_relation
                AND l.context_type = 'email_list' AND l.payload = json(p.email_payload))) AS accurate
    FROM with_payloads p JOIN winner w USING (source_relation)
),
failed_rows AS (
    SELECT count(*) AS n FROM android_app_error
    WHERE (screen_width IS NOT NULL AND TRY_CAST(round(TRY_CAST(trim(screen_width) AS DECIMAL(38, 10))) AS INTEGER) IS NULL)
       OR (screen_height IS NOT NULL AND TRY_CAST(round(TRY_CAST(trim(screen_height) AS DECIMAL(38, 10))) AS INTEGER) IS NULL)
       OR (sent_at IS NOT NULL AND (NOT regexp_matches(trim(sent_at),
              '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}(:?\\d{2})?)$')
           OR TRY_CAST(trim(sent_at) AS TIMESTAMPTZ) IS NULL))
),
m AS (
    SELECT CAST((SELECT count(*) FROM canonical) AS DOUBLE)
               / ((SELECT count(DISTINCT event_id) FROM base) + (SELECT count(*) FROM base WHERE event_id IS NULL))
               AS completeness,
           CASE WHEN (SELECT count(*) FROM judged WHERE with_ctx) = 0 THEN 1.0
                ELSE CAST((SELECT count(*) FROM judged WHERE with_ctx AND accurate) AS DOUBLE)
                     / (SELECT count(*) FROM judged WHERE with_ctx) END AS context_accuracy,
           CAST((SELECT count(*) FROM judged WHERE unclassified) AS DOUBLE) / (SELECT count(*) FROM judged)
               AS unclassified_share,
           CAST((SELECT n FROM failed_rows) AS DOUBLE) / (SELECT count(*) FROM base) AS error_share
)
SELECT completeness, CAST(context_accuracy AS DOUBLE) AS context_accuracy, unclassified_share, error_share,
       completeness > 0.99 AS completeness_pass, context_accuracy = 1 AS accuracy_pass,
       unclassified_share < 0.01 AS unclassified_pass, error_share < 0.001 AS error_pass,
       completeness > 0.99 AND context_accuracy = 1 AND unclassified_share < 0.01 AND error_share < 0.001 AS passed
FROM m
"""

REPORT_PAYLOAD_SHAPES = RULE_CONTEXTS + """,
attached AS (
    SELECT source_relation, 'ui_element' AS context_type, json(ui_payload) AS payload
    FROM with_payloads WHERE ui_payload IS NOT NULL
    UNION ALL
    SELECT source_relation, 'email_list', json(email_payload) FROM with_payloads WHERE email_payload IS NOT NULL
),
shaped AS (
    SELECT source_relation, context_type, payload,
           CASE WHEN json_type(payload) = 'NULL' THEN 'null'
                WHEN json_type(payload) = 'ARRAY' THEN
                     CASE WHEN len(list_filter(json_extract(payload, '$[*]'), lambda x: json_type(x) <> 'NULL')) > 0
                           AND len(list_filter(json_extract(payload, '$[*]'),
                                               lambda x: json_type(x) NOT IN ('NULL', 'OBJECT'))) = 0
                          THEN 'array of objects' ELSE 'array' END
                WHEN json_type(payload) = 'OBJECT' THEN 'object'
                ELSE 'scalar' END AS payload_shape
    FROM attached
)
SELECT source_relation, context_type, payload_shape, count(*) AS events,
       count(DISTINCT payload) AS distinct_payloads, payload_shape = 'array of objects' AS expected_shape
FROM shaped GROUP BY 1, 2, 3
"""

SQL_STATEMENTS: dict[str, str] = {
    "report_payload_shapes": REPORT_PAYLOAD_SHAPES,
    "report_acceptance": REPORT_ACCEPTANCE,
    "evaluate_conditions": EVALUATE_CONDITIONS,
    "evaluate_conditions_general": EVALUATE_CONDITIONS_GENERAL,
    "report_context_accuracy": REPORT_CONTEXT_ACCURACY,
    "stitch_user_identities": STITCH_USER_IDENTITIES,
    "active_rules": ACTIVE_RULES,
    "passthrough_columns": PASSTHROUGH_COLUMNS,
    "report_unused_aliases": REPORT_UNUSED_ALIASES,
    "report_cast_errors": REPORT_CAST_ERRORS,
    "rename_events": RENAME_EVENTS,
    "classify_event_type": CLASSIFY_EVENT_TYPE,
    "resolve_app_id": RESOLVE_APP_ID,
    "report_unclassified_relations": REPORT_UNCLASSIFIED_RELATIONS,
    "report_dedupe_losses": REPORT_DEDUPE_LOSSES,
    "report_event_name_variants": REPORT_EVENT_NAME_VARIANTS,
    "sessionize_events": SESSIONIZE_EVENTS,
    "report_completeness": REPORT_COMPLETENESS,
    "report_context_coverage": REPORT_CONTEXT_COVERAGE,
    "report_schema_uris": REPORT_SCHEMA_URIS,
    "report_context_status": REPORT_CONTEXT_STATUS,
    "report_ui_payloads": REPORT_UI_PAYLOADS,
    "report_email_payloads": REPORT_EMAIL_PAYLOADS,
    "select_sources": SELECT_SOURCES,
    "match_event_rules": MATCH_EVENT_RULES,
    "report_rule_conflicts": REPORT_RULE_CONFLICTS,
    "rank_conditional_rules": RANK_CONDITIONAL_RULES,
    "attach_static_contexts": ATTACH_STATIC_CONTEXTS,
    "report_classification": REPORT_CLASSIFICATION,
    "report_top_events": REPORT_TOP_EVENTS,
    "reconcile_counts": RECONCILE_COUNTS,
    "report_source_volume": REPORT_SOURCE_VOLUME,
    "report_scale": REPORT_SCALE,
    "report_health": REPORT_HEALTH,
    "report_daily_quality": REPORT_DAILY_QUALITY,
    "report_event_time_anomalies": REPORT_EVENT_TIME_ANOMALIES,
    "report_arrival_delay": REPORT_ARRIVAL_DELAY,
}
