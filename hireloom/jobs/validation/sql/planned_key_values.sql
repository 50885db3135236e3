-- Each row's value, as text, of the keys planned to be unique; null if a part is null.
SELECT 'application_key' AS rule, id,
       profiles_database_id || '|' || openings_id || '|' || vendor_id AS key_value
FROM applications_id
UNION ALL SELECT 'slot_key', id, slot_key FROM screenings
UNION ALL SELECT 'event_id', id, event_id FROM screenings
UNION ALL
SELECT 'room_time', id,
       room_id || '|' || strftime(timezone('UTC', scheduled_at), '%Y-%m-%d %H:%M:%S.%f')
FROM screenings
UNION ALL SELECT 'candidate_code', id, candidate_id FROM profiles_database
UNION ALL SELECT 'username', id, name FROM master_records WHERE kind = 'user'
