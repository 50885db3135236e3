-- Per scorable session and required skill, each question (if any) with its latest answer (if any).
WITH tests AS (FROM openings QUALIFY count(*) OVER (PARTITION BY opening_id) = 1),
required AS (SELECT DISTINCT opening_id, unnest(required_skills).skill_id AS skill_id FROM tests),
asked AS (SELECT opening_id, unnest(questions, recursive := true) FROM tests),
latest AS (
    FROM (SELECT id AS session_id, unnest(answers) AS answer FROM assessment_sessions)
    QUALIFY row_number() OVER (
        PARTITION BY session_id, answer.question_id
        ORDER BY answer.created_at DESC NULLS LAST, answer.id DESC
    ) = 1
)
SELECT s.id AS session_id, s.opening_id, s.candidate_id, r.skill_id, q.question_id,
       q.difficulty_level, l.answer,
       CASE WHEN q.question_id IS NOT NULL THEN if(l.answer.is_correct, 100, 0) END AS points
FROM assessment_sessions s
JOIN tests t ON t.opening_id = s.opening_id
LEFT JOIN required r ON r.opening_id = s.opening_id AND r.skill_id IS NOT NULL
LEFT JOIN asked q ON q.opening_id = s.opening_id AND q.skill_id = r.skill_id
LEFT JOIN latest l ON l.session_id = s.id AND l.answer.question_id = q.question_id
