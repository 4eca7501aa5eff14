-- Canonical rows reduced to the columns the volume and classification
-- reports use: every source row tagged with its relation, the winning rule
-- of its relation, one kept row per event id (all NULL ids are one id) by
-- relation precedence and then earliest receipt.
base AS (
    SELECT 'web.pages' AS source_relation, id AS event_id, received_at AS collector_tstamp,
           "timestamp" AS derived_tstamp, name AS event_name, podcast_name,
           CAST(NULL AS VARCHAR) AS mailing_list, CAST(NULL AS VARCHAR) AS social_channel_navigated_to,
           resource_series, anonymous_id AS domain_userid, CAST(NULL AS VARCHAR) AS app_id,
           user_id FROM web_pages
    UNION ALL SELECT 'web.tracks', id, received_at, "timestamp", coalesce(event_text, event),
           NULL, NULL, NULL, NULL, anonymous_id, NULL, user_id FROM web_tracks
    UNION ALL SELECT 'web.cta_click', id, received_at, "timestamp", coalesce(event_text, event),
           podcast, NULL, social_channel_navigated_to, resource_series, anonymous_id, NULL, user_id
           FROM web_cta_click
    UNION ALL SELECT 'web.email_submit', id, received_at, "timestamp", coalesce(event_text, event),
           NULL, mailing_list, NULL, NULL, anonymous_id, NULL, user_id FROM web_email_submit
    UNION ALL SELECT 'ios.screens', id, received_at, "timestamp", name,
           series_name, NULL, NULL, resource_series, anonymous_id, context_app_name, userid FROM ios_screens
    UNION ALL SELECT 'android.app_error', id, received_at, "timestamp", event,
           NULL, NULL, NULL, NULL, anonymous_id, context_app_name, user_testing FROM android_app_error
    UNION ALL SELECT 'server.identifies', id, received_at, "timestamp", CAST(NULL AS VARCHAR),
           NULL, NULL, NULL, NULL, anonymous_id, NULL, user_id FROM server_identifies
),
winner AS (
    SELECT r.source_relation, h.snowplow_event AS rule_event, h.source_pattern, h.priority
    FROM rels r LEFT JOIN hits h ON h.source_relation = r.source_relation AND h.rule_rank = 1
),
ranked_rel AS (
    SELECT *, row_number() OVER (ORDER BY coalesce(priority, 999999), source_pattern NULLS LAST,
                                          rule_event NULLS LAST, source_relation) AS relation_rank
    FROM winner
),
kept AS (
    SELECT b.*, w.rule_event,
           row_number() OVER (PARTITION BY b.event_id ORDER BY w.relation_rank, b.collector_tstamp NULLS LAST) AS rn
    FROM base b JOIN ranked_rel w USING (source_relation)
),
canonical AS (
    SELECT source_relation, event_id, collector_tstamp, derived_tstamp,
           podcast_name, mailing_list, social_channel_navigated_to, resource_series, domain_userid,
           user_id, event_name AS original_event_name,
           coalesce(rule_event, event_name) AS event_name,
           CASE WHEN coalesce(rule_event, event_name) IN ('page_view', 'page_ping')
                THEN coalesce(rule_event, event_name) ELSE 'unstruct' END AS event
    FROM kept WHERE rn = 1
)
