WITH applications AS (
    SELECT a.id,
           CASE WHEN a.candidate_type IS NULL THEN p.candidate_type END AS candidate_type,
           CASE WHEN a.bench_type IS NULL THEN p.bench_type END AS bench_type,
           CASE WHEN a.candidate_cost IS NULL AND abs(round(p.candidate_cost, 2)) < 10000000000
                THEN round(p.candidate_cost, 2)::VARCHAR END AS candidate_cost,
           CASE WHEN a.recruitment_notes IS NULL THEN p.recruitment_notes END AS recruitment_notes,
           CASE WHEN a.candidate_document IS NULL THEN p.candidate_document END
               AS candidate_document
    FROM applications_id a JOIN profiles_database p ON p.id = a.profiles_database_id
),
interviews AS (
    SELECT s.id,
           CASE WHEN s.pre_screening_report IS NULL THEN p.screening_report END
               AS pre_screening_report,
           CASE WHEN s.post_screening_report IS NULL
                THEN coalesce(p.edited_psr, a.post_screening_report) END AS post_screening_report,
           CASE WHEN s.screening_report_link IS NULL THEN a.screening_report_link END
               AS screening_report_link,
           CASE WHEN s.transcript IS NULL THEN a.transcript END AS transcript
    FROM screenings s
    LEFT JOIN profiles_database p ON p.id = s.candidate_id
    LEFT JOIN applications_id a ON a.id = s.application_id
),
cells AS (
    FROM {{shared_backfill_cells}}
    UNION ALL
    SELECT 'applications_id', * FROM (UNPIVOT applications ON COLUMNS(* EXCLUDE id))
    UNION ALL
    SELECT 'screenings', * FROM (UNPIVOT interviews ON COLUMNS(* EXCLUDE id))
)
FROM cells WHERE new_value IS NOT NULL
