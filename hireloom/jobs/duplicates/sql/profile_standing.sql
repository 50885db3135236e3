-- Profiles with their reference counts and their place among the profiles of their code.
WITH counted AS (
    SELECT p.id, p.airtable_id, p.candidate_id, p.created_at,
           (SELECT count(*) FROM applications_id a WHERE a.profiles_database_id = p.id)
               AS application_refs,
           (SELECT count(*) FROM screenings s WHERE s.candidate_id = p.id) AS screening_refs
    FROM profiles_database p
)
SELECT *,
       CASE WHEN candidate_id IS NOT NULL THEN row_number() OVER best_first END AS keep_rank,
       CASE WHEN candidate_id IS NOT NULL THEN count(*) OVER (PARTITION BY candidate_id) END
           AS group_rows,
       CASE WHEN candidate_id IS NOT NULL THEN first_value(id) OVER best_first END AS winner_id
FROM counted
WINDOW best_first AS (
    PARTITION BY candidate_id
    ORDER BY application_refs DESC, screening_refs DESC, created_at DESC NULLS FIRST, id DESC
)
