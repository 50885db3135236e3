-- Per target, a row is null without a source, true if it is a gap and false if it is filled.
WITH profiles AS (
    SELECT if(vendor_id IS NULL, NULL, vendors_id IS NULL) AS vendors_id FROM profiles_database
),
applications AS (
    SELECT if(a.form_filled_by IS NULL, NULL, a.form_filled_by_id IS NULL) AS form_filled_by_id,
           if(p.candidate_type IS NULL, NULL, a.candidate_type IS NULL) AS candidate_type,
           if(p.bench_type IS NULL, NULL, a.bench_type IS NULL) AS bench_type,
           if(p.candidate_cost IS NULL, NULL, a.candidate_cost IS NULL) AS candidate_cost,
           if(p.recruitment_notes IS NULL, NULL, a.recruitment_notes IS NULL) AS recruitment_notes,
           if(p.candidate_document IS NULL, NULL, a.candidate_document IS NULL)
               AS candidate_document
    FROM applications_id a LEFT JOIN profiles_database p ON p.id = a.profiles_database_id
),
interviews AS (
    SELECT if(s.legacy_date IS NULL, NULL, s.scheduled_at IS NULL) AS scheduled_at,
           if(s.slotkey IS NULL, NULL, s.slot_key IS NULL) AS slot_key,
           if(s.screener_assigned IS NULL, NULL, s.screener_id IS NULL) AS screener_id,
           if(p.screening_report IS NULL, NULL, s.pre_screening_report IS NULL)
               AS pre_screening_report,
           if(a.screening_report_link IS NULL, NULL, s.screening_report_link IS NULL)
               AS screening_report_link,
           if(a.transcript IS NULL, NULL, s.transcript IS NULL) AS transcript
    FROM screenings s
    LEFT JOIN profiles_database p ON p.id = s.candidate_id
    LEFT JOIN applications_id a ON a.id = s.application_id
),
counted(table_name, column_name, counts) AS (
    SELECT 'profiles_database', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*), false))] FROM profiles
    ) ON COLUMNS(*))
    UNION ALL SELECT 'applications_id', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*), false))] FROM applications
    ) ON COLUMNS(*))
    UNION ALL SELECT 'screenings', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*), false))] FROM interviews
    ) ON COLUMNS(*))
)
SELECT table_name, column_name, counts[1] AS total_rows, counts[2] AS source_rows,
       counts[3] AS gap_rows
FROM counted
