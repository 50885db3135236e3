SELECT s.id AS screening_id,
       row_number() OVER (ORDER BY md5('42:' || s.id), s.id)::INTEGER AS sample_rank,
       s.scheduled_at, a.status AS application_status, p.candidate_name, o.job_title,
       v.name AS vendor_name, s.candidate_id = a.profiles_database_id AS same_candidate
FROM screenings s
LEFT JOIN applications_id a ON a.id = s.application_id
LEFT JOIN profiles_database p ON p.id = s.candidate_id
LEFT JOIN openings o ON o.id = a.openings_id
LEFT JOIN master_records v ON v.kind = 'vendor' AND v.id = s.vendor_id
QUALIFY sample_rank <= 20
