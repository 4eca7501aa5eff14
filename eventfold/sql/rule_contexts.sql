-- The UI and email payloads of each canonical row: the first-ranked active
-- conditional rule of the relation when its fixed field test holds, else the
-- smallest active static payload; text that is not JSON counts as none.
cond AS (
    SELECT lower(table_schema || '.' || table_name) AS relation_key, context_type,
           condition_field, condition_operator, condition_value, context_data,
           row_number() OVER (PARTITION BY lower(table_schema || '.' || table_name), context_type
                ORDER BY rule_order NULLS LAST, condition_field NULLS LAST, condition_value NULLS LAST,
                         context_data NULLS LAST, condition_operator NULLS LAST) AS rn
    FROM conditional_context_rules WHERE is_active IS TRUE
),
stat AS (
    SELECT lower(table_schema || '.' || table_name) AS relation_key, context_type, min(context_data) AS context_data
    FROM static_context_rules WHERE is_active IS TRUE GROUP BY ALL
),
uris AS (
    SELECT max(value) FILTER (WHERE name = 'ui_element') AS ui_uri,
           max(value) FILTER (WHERE name = 'email_list') AS email_uri
    FROM migration_settings WHERE setting = 'context_schema'
),
with_payloads AS (
    SELECT c.*,
        coalesce(
            CASE WHEN ((cu.condition_operator = 'IS NULL' AND c.resource_series IS NULL)
                       OR (cu.condition_field = 'podcast_name' AND c.podcast_name = cu.condition_value)
                       OR (cu.condition_field = 'social_channel_navigated_to'
                           AND c.social_channel_navigated_to = cu.condition_value)
                       OR (cu.condition_field = 'resource_series' AND c.resource_series = cu.condition_value))
                      AND json_valid(cu.context_data) THEN cu.context_data END,
            CASE WHEN json_valid(su.context_data) THEN su.context_data END) AS ui_payload,
        coalesce(
            CASE WHEN ce.condition_field = 'mailing_list' AND c.mailing_list = ce.condition_value
                      AND json_valid(ce.context_data) THEN ce.context_data END,
            CASE WHEN json_valid(se.context_data) THEN se.context_data END) AS email_payload
    FROM canonical c
    LEFT JOIN cond cu ON cu.relation_key = c.source_relation AND cu.context_type = 'ui_element' AND cu.rn = 1
    LEFT JOIN cond ce ON ce.relation_key = c.source_relation AND ce.context_type = 'email_list' AND ce.rn = 1
    LEFT JOIN stat su ON su.relation_key = c.source_relation AND su.context_type = 'ui_element'
    LEFT JOIN stat se ON se.relation_key = c.source_relation AND se.context_type = 'email_list'
)
