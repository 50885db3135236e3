WITH parents AS (
    SELECT kind AS parent, id AS key FROM master_records
    UNION ALL SELECT 'profile', id FROM profiles_database
    UNION ALL SELECT 'profile link', airtable_id FROM profiles_database
    UNION ALL SELECT 'application', id FROM applications_id
    UNION ALL SELECT 'application link', airtable_id FROM applications_id
    UNION ALL SELECT 'opening', id FROM openings
    UNION ALL SELECT 'opening code', opening_id::VARCHAR FROM openings
    UNION ALL SELECT 'room', id FROM rooms
    UNION ALL SELECT 'status', id FROM status_config
),
cells(table_name, row_key, cell) AS (
    SELECT 'profiles_database', id, unnest([
        ['vendors_id', 'vendor', vendors_id], ['location_id', 'location', location_id]
    ]) FROM profiles_database
    UNION ALL SELECT 'applications_id', id, unnest([
        ['profiles_database_id', 'profile', profiles_database_id],
        ['openings_id', 'opening', openings_id], ['vendor_id', 'vendor', vendor_id],
        ['form_filled_by_id', 'screener', form_filled_by_id],
        ['status_config_id', 'status', status_config_id]
    ]) FROM applications_id
    UNION ALL SELECT 'screenings', id, unnest([
        ['application_id', 'application', application_id],
        ['candidate_id', 'profile', candidate_id], ['vendor_id', 'vendor', vendor_id],
        ['room_id', 'room', room_id], ['screener_id', 'screener', screener_id],
        ['status_config_id', 'status', status_config_id]
    ]) FROM screenings
    UNION ALL SELECT 'openings', id, unnest([
        ['client_id', 'client', client_id],
        ['client_department_id', 'department', client_department_id],
        ['status_config_id', 'status', status_config_id]
    ]) FROM openings
    UNION ALL
    SELECT 'screener_assignments', screener_id || '|' || application_id || '|' || role, unnest([
        ['screener_id', 'screener', screener_id], ['application_id', 'application', application_id]
    ]) FROM screener_assignments
    UNION ALL SELECT 'candidate_skill_map', id::VARCHAR, unnest([
        ['candidate_id', 'profile link', candidate_id],
        ['application_id', 'application link', application_id], ['skill_id', 'skill', skill_id]
    ]) FROM candidate_skill_map
    UNION ALL SELECT 'assessment_sessions', id, ['opening_id', 'opening code', opening_id::VARCHAR]
    FROM assessment_sessions
)
SELECT table_name, row_key, cell[1] AS column_name, cell[3] AS missing_key
FROM cells ANTI JOIN parents ON parent = cell[2] AND key = cell[3]
WHERE cell[3] IS NOT NULL
