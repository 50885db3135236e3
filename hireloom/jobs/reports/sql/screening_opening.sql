SELECT s.airtable_id AS screening_airtable_id, o.opening_id::VARCHAR AS opening_code, o.job_title
FROM screenings s
LEFT JOIN applications_id a ON a.id = s.application_id
LEFT JOIN openings o ON o.id = a.openings_id
