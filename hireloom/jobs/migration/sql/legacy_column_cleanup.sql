SELECT table_name, column_name, total_rows AS archive_rows, filled_rows,
       total_rows AS remaining_rows
FROM {{column_fill}}
WHERE table_name = 'profiles_database' AND column_name IN (
        'candidate_cost', 'bench_type', 'candidate_type', 'recruitment_notes', 'tech_self_rating',
        'comments', 'screening_report')
   OR table_name = 'applications_id' AND column_name IN (
        'update_airtable', 'pre_l1_transcript', 'screening_report_link', 'post_screening_report',
        'transcript', 'form_filled_by')
   OR table_name = 'screenings' AND column_name IN (
        'candidate_name', 'skill', 'cv_link', 'candidate_profile_id', 'screener_assigned',
        'ai_interview_link', 'screener_evaluation_report', 'test_date', 'legacy_date', 'slotkey')
