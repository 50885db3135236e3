WITH requirements AS (
    SELECT *,
           if(entry.skill_id IN (SELECT id FROM master_records WHERE kind = 'skill'),
              'stored', 'unknown_skill') AS outcome
    FROM (SELECT id AS owner_id, unnest(required_skills) AS entry,
                 generate_subscripts(required_skills, 1) AS place FROM openings)
    WHERE entry IS NOT NULL
),
asked AS (
    SELECT q.*,
           CASE WHEN r.outcome IS DISTINCT FROM 'stored' THEN 'no_requirement'
                WHEN q.entry.difficulty_level IN ('easy', 'moderate', 'difficult') THEN 'stored'
                ELSE 'unknown_level' END AS outcome
    FROM (SELECT id AS owner_id, opening_id, unnest(questions) AS entry,
                 generate_subscripts(questions, 1) AS place FROM openings) q
    LEFT JOIN requirements r ON r.owner_id = q.owner_id AND r.entry.skill_id = q.entry.skill_id
    WHERE q.entry IS NOT NULL
),
answered AS (
    SELECT a.*,
           CASE WHEN (SELECT count(*) FROM openings o WHERE o.opening_id = a.opening_id) <> 1
                    THEN 'no_single_opening'
                WHEN EXISTS (FROM asked q WHERE q.outcome = 'stored' AND q.opening_id = a.opening_id
                             AND q.entry.question_id = a.entry.question_id) THEN 'stored'
                ELSE 'not_assigned' END AS outcome
    FROM (SELECT id AS owner_id, opening_id, unnest(answers) AS entry,
                 generate_subscripts(answers, 1) AS place FROM assessment_sessions) a
    WHERE a.entry IS NOT NULL
)
SELECT 'skill_map' AS table_name, owner_id, place::INTEGER AS position, outcome FROM requirements
UNION ALL SELECT 'opening_skill_question', owner_id, place::INTEGER, outcome FROM asked
UNION ALL SELECT 'opening_assessment_answer', owner_id, place::INTEGER, outcome FROM answered
