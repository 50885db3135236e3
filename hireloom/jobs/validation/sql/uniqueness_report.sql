WITH key_values AS (
    SELECT rule, key_value FROM {{planned_key_values}}
    UNION ALL SELECT 'opening_code', opening_id::VARCHAR FROM openings
    UNION ALL
    SELECT 'assignment_key', screener_id || '|' || application_id || '|' || role
    FROM screener_assignments
    UNION ALL SELECT 'candidate_skill', candidate_id || '|' || skill_id FROM candidate_skill_map
    UNION ALL SELECT 'status_code', domain || '|' || code FROM status_config
),
sized AS (SELECT *, count(*) OVER (PARTITION BY rule, key_value) AS holders FROM key_values),
rules AS (
    SELECT unnest(['application_key', 'slot_key', 'event_id', 'room_time', 'candidate_code',
                   'username', 'opening_code', 'assignment_key', 'candidate_skill', 'status_code'])
        AS rule
)
SELECT rule, count(key_value) AS checked_rows, count(holders) - count(key_value) AS exempt_rows,
       count(DISTINCT key_value) FILTER (holders > 1) AS duplicate_groups,
       count(key_value) - count(DISTINCT key_value) AS surplus_rows,
       duplicate_groups = 0 AS adoptable
FROM rules LEFT JOIN sized USING (rule)
GROUP BY rule
