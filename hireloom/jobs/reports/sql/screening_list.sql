WITH linked AS (
    SELECT s.id, s.scheduled_at, s.status, p.candidate_name, p.airtable_id AS link,
           v.name AS vendor_name, o.opening_id, o.job_title, o.required_skills
    FROM screenings s
    LEFT JOIN applications_id a ON a.id = s.application_id
    LEFT JOIN openings o ON o.id = a.openings_id
    LEFT JOIN profiles_database p ON p.id = s.candidate_id
    LEFT JOIN master_records v ON v.kind = 'vendor' AND v.id = s.vendor_id
),
rated AS (
    SELECT e.id,
           list({'skill_id': e.entry.skill_id, 'skill_name': k.name, 'level_id': e.entry.level_id,
                 'self_rating': r.self_rating, 'overall_rating': r.overall_rating}
                ORDER BY e.entry.skill_id) AS skills
    FROM (SELECT id, link, unnest(required_skills) AS entry FROM linked) e
    LEFT JOIN master_records k ON k.kind = 'skill' AND k.id = e.entry.skill_id
    LEFT JOIN candidate_skill_map r ON r.candidate_id = e.link AND r.skill_id = e.entry.skill_id
    WHERE e.entry.skill_id IS NOT NULL
    GROUP BY e.id
)
SELECT id AS screening_id, scheduled_at, status, candidate_name, vendor_name,
       opening_id AS opening_code, job_title, coalesce(skills, []) AS skills
FROM linked LEFT JOIN rated USING (id)
