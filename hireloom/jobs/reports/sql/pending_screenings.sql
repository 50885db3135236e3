SELECT s.id AS screening_id, s.status, s.scheduled_at, s.meeting_link,
       a.status AS application_status, p.candidate_id AS candidate_code, p.candidate_name,
       p.candidate_email
FROM screenings s
LEFT JOIN applications_id a ON a.id = s.application_id
LEFT JOIN profiles_database p ON p.id = s.candidate_id
WHERE lower(trim(s.status, ' ')) IN ('scheduled', 'pending', 'rescheduled')
