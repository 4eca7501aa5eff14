-- The seven source relations, the active event rules that apply to each
-- (EXACT: equal to the lower-cased pattern; LIKE: matches it, no escape
-- character), ranked by priority (NULL as 999999), pattern, event name.
WITH rels(source_relation) AS (
    VALUES ('web.pages'), ('web.tracks'), ('web.cta_click'), ('web.email_submit'),
           ('ios.screens'), ('android.app_error'), ('server.identifies')
),
rules AS (SELECT * FROM event_rules WHERE is_active IS TRUE),
hits AS (
    SELECT r.source_relation, u.snowplow_event, u.source_pattern, CAST(u.priority AS INTEGER) AS priority,
           CAST(row_number() OVER (PARTITION BY r.source_relation
                ORDER BY coalesce(u.priority, 999999), u.source_pattern NULLS LAST,
                         u.snowplow_event NULLS LAST) AS INTEGER) AS rule_rank
    FROM rels r
    JOIN rules u
      ON (u.pattern_type = 'EXACT' AND lower(u.source_pattern) = r.source_relation)
      OR (u.pattern_type = 'LIKE' AND r.source_relation LIKE lower(u.source_pattern))
)
