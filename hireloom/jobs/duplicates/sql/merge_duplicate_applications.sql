SELECT id AS loser_id,
       first_value(id) OVER (
           PARTITION BY profiles_database_id, openings_id, vendor_id
           ORDER BY status IS DISTINCT FROM 'Candidate Created' DESC, screening_refs DESC,
                    assigned DESC, created_at DESC NULLS FIRST, id DESC
       ) AS winner_id,
       screening_refs AS moved_screenings,
       assigned AS moved_assignments
FROM {{application_usage}}
WHERE grouped
QUALIFY loser_id <> winner_id
