WITH pruned AS (
    SELECT id FROM {{prune_duplicate_applications}} WHERE action = 'drop'
),
remaining AS (
    SELECT id, profiles_database_id,
           CASE WHEN grouped THEN first_value(id) OVER (
               PARTITION BY profiles_database_id, openings_id, vendor_id
               ORDER BY status IS DISTINCT FROM 'Candidate Created' DESC, screening_refs DESC,
                        assigned DESC, created_at DESC NULLS FIRST, id DESC
           ) ELSE id END AS winner_id
    FROM {{application_usage}}
    WHERE id NOT IN (SELECT id FROM pruned)
),
counted AS (
    SELECT p.id, p.candidate_id, p.created_at,
           (SELECT count(*) FROM remaining a
            WHERE a.profiles_database_id = p.id AND a.id = a.winner_id) AS applied,
           (SELECT count(*) FROM screenings s WHERE s.candidate_id = p.id) AS screened
    FROM profiles_database p
)
SELECT 'applications_id' AS table_name, id, 'pruned' AS fate, NULL::VARCHAR AS merged_into
FROM pruned
UNION ALL
SELECT 'applications_id', id, CASE WHEN id = winner_id THEN 'kept' ELSE 'merged' END,
       nullif(winner_id, id)
FROM remaining
UNION ALL
SELECT 'profiles_database', id,
       CASE WHEN candidate_id IS NOT NULL AND applied + screened = 0 AND row_number() OVER (
           PARTITION BY candidate_id
           ORDER BY applied DESC, screened DESC, created_at DESC NULLS FIRST, id DESC
       ) > 1 THEN 'pruned' ELSE 'kept' END,
       NULL
FROM counted
