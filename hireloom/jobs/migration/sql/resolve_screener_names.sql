WITH entries AS (
    SELECT 'applications_id' AS table_name, id, form_filled_by AS entered_text,
           form_filled_by_id AS stored_id
    FROM applications_id
    UNION ALL
    SELECT 'screenings', id, screener_assigned, screener_id FROM screenings
),
matched AS (
    SELECT e.table_name, e.id, e.entered_text, e.stored_id, count(m.id) AS matches,
           min(m.id) FILTER (m.airtable_id = e.entered_text) AS by_link, min(m.id) AS lowest
    FROM entries e
    LEFT JOIN (FROM master_records WHERE kind = 'screener') m
        ON m.airtable_id = e.entered_text OR lower(m.name) = lower(e.entered_text)
    WHERE e.entered_text IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, id, entered_text, matches,
       CASE WHEN by_link IS NOT NULL THEN 'upstream_id' WHEN matches > 0 THEN 'name' ELSE 'none' END
           AS matched_by,
       coalesce(by_link, lowest) AS resolved_id,
       coalesce(stored_id, resolved_id) AS final_id,
       coalesce(stored_id <> resolved_id, false) AS disagrees
FROM matched
