WITH filled(table_name, column_name, filled_rows) AS (
    SELECT 'profiles_database', 'any_compliance_or_report',
           count(coalesce(compliance_result, compliance_summary, edited_psr))
    FROM profiles_database
    UNION ALL SELECT 'profiles_database', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM profiles_database) ON COLUMNS(*))
    UNION ALL SELECT 'applications_id', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM applications_id) ON COLUMNS(*))
    UNION ALL SELECT 'screenings', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM screenings) ON COLUMNS(*))
    UNION ALL SELECT 'screener_assignments', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM screener_assignments) ON COLUMNS(*))
    UNION ALL SELECT 'candidate_skill_map', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM candidate_skill_map) ON COLUMNS(*))
    UNION ALL SELECT 'openings', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM openings) ON COLUMNS(*))
    UNION ALL SELECT 'rooms', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM rooms) ON COLUMNS(*))
    UNION ALL SELECT 'booking_requests', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM booking_requests) ON COLUMNS(*))
    UNION ALL SELECT 'sync_changes', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM sync_changes) ON COLUMNS(*))
    UNION ALL SELECT 'assessment_sessions', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM assessment_sessions) ON COLUMNS(*))
    UNION ALL SELECT 'master_records', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM master_records) ON COLUMNS(*))
    UNION ALL SELECT 'status_config', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM status_config) ON COLUMNS(*))
)
SELECT table_name, column_name, total_rows, filled_rows
FROM filled JOIN {{row_counts}} USING (table_name)
