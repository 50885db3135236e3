WITH required AS (
    SELECT 'profiles_database' AS table_name, *
    FROM (SELECT id, candidate_id, candidate_name FROM profiles_database)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'applications_id', *
    FROM (SELECT id, profiles_database_id, openings_id, vendor_id, status FROM applications_id)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'screenings', *
    FROM (SELECT id, application_id, candidate_id, scheduled_at::VARCHAR AS scheduled_at
          FROM screenings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'openings', *
    FROM (SELECT id, opening_id::VARCHAR AS opening_id, client_id, job_title, status FROM openings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
),
ranged(table_name, row_key, column_name, cell, lowest, highest) AS (
    SELECT 'profiles_database', id, 'communication_rating', communication_rating, 1, 5
    FROM profiles_database
    UNION ALL SELECT 'profiles_database', id, 'confidence_rating', confidence_rating, 1, 5
    FROM profiles_database
    UNION ALL SELECT 'candidate_skill_map', id::VARCHAR, 'overall_rating', overall_rating, 1, 5
    FROM candidate_skill_map
    UNION ALL SELECT 'candidate_skill_map', id::VARCHAR, 'pre_screening_ai_rating',
                     pre_screening_ai_rating, 0, 5
    FROM candidate_skill_map
    UNION ALL SELECT 'candidate_skill_map', id::VARCHAR, 'self_rating', self_rating, 1, 10
    FROM candidate_skill_map
)
SELECT table_name, id AS row_key, column_name, 'not_null' AS rule, cell AS bad_value
FROM required WHERE cell IS NULL
UNION ALL
SELECT table_name, row_key, column_name, 'range', cell::VARCHAR
FROM ranged WHERE cell < lowest OR cell > highest
UNION ALL
SELECT 'screener_assignments', screener_id || '|' || application_id || '|' || role, 'role', 'enum',
       role
FROM screener_assignments WHERE role NOT IN ('screener', 'tech_screener', 'form_filler')
UNION ALL
SELECT 'assessment_sessions', id, 'status', 'enum', status
FROM assessment_sessions
WHERE status NOT IN ('not_started', 'in_progress', 'paused', 'completed', 'abandoned')
