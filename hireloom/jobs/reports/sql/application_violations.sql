WITH noted AS (
    SELECT 'compliance' AS violation_type, id AS source_id, airtable_id AS link,
           nullif(trim(compliance_violations, ' '), '') AS subject,
           nullif(trim(compliance_violations_remarks, ' '), '') AS detail
    FROM applications_id
    WHERE coalesce(subject, detail) IS NOT NULL
    UNION ALL
    SELECT 'skill', r.id::VARCHAR, r.application_id, nullif(trim(k.name, ' '), ''),
           trim(r.skills_violation_justification, ' ')
    FROM candidate_skill_map r LEFT JOIN master_records k ON k.kind = 'skill' AND k.id = r.skill_id
    WHERE trim(r.skills_violation_justification, ' ') <> ''
)
SELECT violation_type, source_id, a.id AS application_id, p.candidate_name, subject, detail
FROM noted
JOIN applications_id a ON a.airtable_id = noted.link
LEFT JOIN profiles_database p ON p.id = a.profiles_database_id
