WITH counting AS (
    SELECT *, coalesce(lower(trim(status, ' ')) = 'completed', false) AS is_done
    FROM onboarding_events
    WHERE id IN (SELECT id FROM {{migrate_onboarding}} WHERE outcome = 'kept')
)
SELECT a.id AS application_id, a.profiles_database_id, a.openings_id, a.vendor_id,
       count(*) FILTER (is_done) AS done,
       max(event_date) FILTER (is_done) AS last_done_date,
       coalesce(list(m.event_type ORDER BY m.event_type)
                FILTER (NOT is_done AND event_date < DATE '2026-04-02'), []) AS overdue_types,
       coalesce(list(m.event_type ORDER BY m.event_type) FILTER (e.id IS NULL), []) AS missing_types
FROM applications_id a
CROSS JOIN {{onboarding_milestones}} m
LEFT JOIN counting e ON e.selected_id = a.id AND e.event_type = m.event_type
WHERE lower(trim(a.status, ' ')) = 'selected' OR a.id IN (SELECT selected_id FROM counting)
GROUP BY a.id, a.profiles_database_id, a.openings_id, a.vendor_id
