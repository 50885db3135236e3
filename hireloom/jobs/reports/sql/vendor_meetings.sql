SELECT s.id AS screening_id, v.id AS vendor_id, v.name AS vendor_name, s.scheduled_at, s.status,
       s.meeting_link, p.candidate_name, o.opening_id AS opening_code, o.job_title
FROM screenings s
JOIN applications_id a ON a.id = s.application_id
JOIN master_records v ON v.kind = 'vendor' AND v.id = a.vendor_id
LEFT JOIN profiles_database p ON p.id = a.profiles_database_id
LEFT JOIN openings o ON o.id = a.openings_id
WHERE lower(trim(v.status, ' ')) = 'active'
