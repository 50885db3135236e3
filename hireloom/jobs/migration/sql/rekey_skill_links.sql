WITH matches AS (
    SELECT 'candidate_skill_map' AS table_name, r.id::VARCHAR AS row_id,
           'candidate_id' AS column_name, r.candidate_id AS old_key, p.id AS parent_id
    FROM candidate_skill_map r LEFT JOIN profiles_database p ON p.airtable_id = r.candidate_id
    UNION ALL
    SELECT 'candidate_skill_map', r.id::VARCHAR, 'application_id', r.application_id, a.id
    FROM candidate_skill_map r LEFT JOIN applications_id a ON a.airtable_id = r.application_id
    UNION ALL
    SELECT 'assessment_sessions', s.id, 'opening_id', s.opening_id::VARCHAR, o.id
    FROM assessment_sessions s LEFT JOIN openings o ON o.opening_id = s.opening_id
)
SELECT table_name, row_id, column_name, old_key,
       CASE count(parent_id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END
           AS outcome,
       CASE WHEN count(parent_id) = 1 THEN min(parent_id) END AS new_id
FROM matches
WHERE old_key IS NOT NULL
GROUP BY table_name, row_id, column_name, old_key
