WITH named AS {{resolve_screener_names}}
SELECT s.id,
       coalesce(s.scheduled_at, s.legacy_date) AS scheduled_at,
       coalesce(s.slot_key, s.slotkey) AS slot_key,
       coalesce(s.screener_id, held_by.resolved_id) AS screener_id,
       coalesce(s.pre_screening_report, p.screening_report) AS pre_screening_report,
       coalesce(s.post_screening_report, p.edited_psr, a.post_screening_report)
           AS post_screening_report,
       coalesce(s.screening_report_link, a.screening_report_link) AS screening_report_link,
       coalesce(s.transcript, a.transcript) AS transcript,
       coalesce(a.candidate_type, applicant.candidate_type) AS candidate_type,
       coalesce(a.form_filled_by_id, filled_by.resolved_id) AS form_filled_by_id,
       s.slotkey AS archived_slotkey
FROM screenings s
LEFT JOIN profiles_database p ON p.id = s.candidate_id
LEFT JOIN applications_id a ON a.id = s.application_id
LEFT JOIN profiles_database applicant ON applicant.id = a.profiles_database_id
LEFT JOIN named held_by ON held_by.table_name = 'screenings' AND held_by.id = s.id
LEFT JOIN named filled_by ON filled_by.table_name = 'applications_id' AND filled_by.id = a.id
