-- The cells that both backfills set: phones, screeners, and the schedule of screenings.
SELECT 'profiles_database' AS table_name, id, 'candidate_contact' AS column_name,
       nullif(regexp_replace(candidate_contact, '\.0+$', ''), candidate_contact) AS new_value
FROM profiles_database
UNION ALL
SELECT 'applications_id', a.id, 'form_filled_by_id', n.resolved_id
FROM applications_id a
JOIN {{resolve_screener_names}} n ON n.table_name = 'applications_id' AND n.id = a.id
WHERE a.form_filled_by_id IS NULL
UNION ALL
SELECT 'screenings', s.id, 'screener_id', n.resolved_id
FROM screenings s
JOIN {{resolve_screener_names}} n ON n.table_name = 'screenings' AND n.id = s.id
WHERE s.screener_id IS NULL
UNION ALL
SELECT 'screenings', id, 'scheduled_at', strftime(timezone('UTC', legacy_date), '%Y-%m-%d %H:%M:%S')
FROM screenings WHERE scheduled_at IS NULL
UNION ALL
SELECT 'screenings', id, 'slot_key', slotkey FROM screenings WHERE slot_key IS NULL
