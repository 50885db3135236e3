SELECT 'profiles_database' AS table_name, count(*) AS total_rows FROM profiles_database
UNION ALL SELECT 'applications_id', count(*) FROM applications_id
UNION ALL SELECT 'screenings', count(*) FROM screenings
UNION ALL SELECT 'screener_assignments', count(*) FROM screener_assignments
UNION ALL SELECT 'candidate_skill_map', count(*) FROM candidate_skill_map
UNION ALL SELECT 'openings', count(*) FROM openings
UNION ALL SELECT 'rooms', count(*) FROM rooms
UNION ALL SELECT 'booking_requests', count(*) FROM booking_requests
UNION ALL SELECT 'sync_changes', count(*) FROM sync_changes
UNION ALL SELECT 'assessment_sessions', count(*) FROM assessment_sessions
UNION ALL SELECT 'master_records', count(*) FROM master_records
UNION ALL SELECT 'status_config', count(*) FROM status_config
