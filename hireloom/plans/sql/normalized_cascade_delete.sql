WITH required AS (
    SELECT DISTINCT o.id, s.id AS skill_id, coalesce(lower(trim(s.status, ' ')) = 'inactive', false) AS gone
    FROM (SELECT id, unnest(required_skills).skill_id AS skill_id FROM openings) o
    JOIN master_records s ON s.id = o.skill_id AND s.kind = 'skill'
),
asked AS (
    SELECT id, skill_id, question_id, gone
    FROM (SELECT id, unnest(questions, recursive := true) FROM openings)
    JOIN required USING (id, skill_id)
),
sessions AS (
    SELECT s.id AS session_id, o.id, s.answers, coalesce(s.status = 'abandoned', false) AS abandoned
    FROM assessment_sessions s
    JOIN (FROM openings QUALIFY count(*) OVER (PARTITION BY opening_id) = 1) o USING (opening_id)
)
SELECT 'room_vendors' AS table_name, r.id AS owner_id, v.id AS target_id, NULL::BIGINT AS item_id,
       coalesce(NOT r.is_active, false) AS deleted
FROM rooms r
JOIN master_records v ON v.kind = 'vendor' AND list_contains(r.vendor_links, v.airtable_id)
UNION ALL
SELECT 'skill_map', id, skill_id, NULL, gone FROM required
UNION ALL
SELECT 'opening_skill_question', id, skill_id, question_id, gone FROM asked
UNION ALL
SELECT 'opening_assessment_result', session_id, skill_id, NULL, gone OR abandoned
FROM sessions JOIN required USING (id)
UNION ALL
SELECT 'opening_assessment_answer', session_id, q.skill_id, a.answer.id, gone OR abandoned
FROM (SELECT *, unnest(answers) AS answer FROM sessions) a
JOIN asked q ON q.id = a.id AND q.question_id = a.answer.question_id
QUALIFY row_number() OVER (PARTITION BY a.answer.id ORDER BY q.skill_id) = 1
