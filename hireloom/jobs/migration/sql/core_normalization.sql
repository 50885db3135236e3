WITH applications AS (
    SELECT a.id, a.profiles_database_id AS candidate_id, a.openings_id AS opening_id,
           p.compliance_result, p.compliance_summary, p.edited_psr
    FROM applications_id a LEFT JOIN profiles_database p ON p.id = a.profiles_database_id
),
interviews AS (
    SELECT s.id,
           CASE WHEN s.post_screening_report IS NULL THEN p.edited_psr END AS post_screening_report,
           p.communication_rating::VARCHAR AS communication_rating,
           p.confidence_rating::VARCHAR AS confidence_rating,
           p.tech_self_rating, p.career_gap, p.screening_report
    FROM screenings s JOIN profiles_database p ON p.id = s.candidate_id
),
cells AS (
    FROM {{shared_backfill_cells}}
    UNION ALL
    SELECT 'profiles_database', id, 'vendor_owner_id', coalesce(vendors_id, vendor_id)
    FROM profiles_database
    UNION ALL
    SELECT 'applications_id', * FROM (UNPIVOT applications ON COLUMNS(* EXCLUDE id))
    UNION ALL
    SELECT 'screenings', * FROM (UNPIVOT interviews ON COLUMNS(* EXCLUDE id))
)
FROM cells WHERE new_value IS NOT NULL
