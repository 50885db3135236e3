WITH both_models AS (
    SELECT p.id AS profile_id, a.id AS application_id, r.skill_id,
           if(r.assessed, 'screening', 'pre_screening') AS assessment_stage,
           'candidate_skill_map' AS source, r.overall_rating, r.created_at, r.id AS place
    FROM candidate_skill_map r
    JOIN profiles_database p ON p.airtable_id = r.candidate_id
    LEFT JOIN applications_id a ON a.airtable_id = r.application_id
    UNION ALL
    SELECT id, NULL, entry.skill_id, coalesce(entry.assessment_stage, 'pre_screening'),
           'candidate_skills', entry.overall_rating, entry.created_at, place
    FROM (SELECT id, unnest(candidate_skills) AS entry,
                 generate_subscripts(candidate_skills, 1) AS place
          FROM profiles_database)
    WHERE entry.skill_id IS NOT NULL
)
SELECT * EXCLUDE (place)
FROM both_models
QUALIFY row_number() OVER (
    PARTITION BY profile_id, application_id, skill_id, assessment_stage
    ORDER BY created_at DESC NULLS LAST, source = 'candidate_skill_map' DESC, place DESC
) = 1
