SELECT a.id AS application_id, a.status, a.created_at, p.candidate_id AS candidate_code,
       p.candidate_name, p.notice_period, l.name AS location_name, o.opening_id AS opening_code,
       o.job_title
FROM applications_id a
LEFT JOIN profiles_database p ON p.id = a.profiles_database_id
LEFT JOIN master_records l ON l.kind = 'location' AND l.id = p.location_id
LEFT JOIN openings o ON o.id = a.openings_id
