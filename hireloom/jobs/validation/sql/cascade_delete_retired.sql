WITH retired AS (
    SELECT id, kind FROM master_records
    WHERE kind IN ('screener', 'skill') AND lower(trim(status, ' ')) = 'inactive'
),
gone_screeners AS (SELECT id FROM retired WHERE kind = 'screener'),
gone_skills AS (SELECT id FROM retired WHERE kind = 'skill'),
gone_rooms AS (SELECT id FROM rooms WHERE NOT is_active),
gone_questions AS (
    FROM (SELECT id, unnest(questions) AS entry FROM openings)
    WHERE entry.skill_id IN (FROM gone_skills)
),
deleted(table_name, row_key) AS (
    SELECT 'master_records', id FROM retired
    UNION ALL SELECT 'rooms', id FROM gone_rooms
    UNION ALL SELECT 'screener_assignments', screener_id || '|' || application_id || '|' || role
    FROM screener_assignments WHERE screener_id IN (FROM gone_screeners)
    UNION ALL SELECT 'candidate_skill_map', id::VARCHAR
    FROM candidate_skill_map WHERE skill_id IN (FROM gone_skills)
),
nulled AS (
    SELECT 'screenings', id, 'room_id' FROM screenings WHERE room_id IN (FROM gone_rooms)
    UNION ALL SELECT 'screenings', id, 'screener_id'
    FROM screenings WHERE screener_id IN (FROM gone_screeners)
    UNION ALL SELECT 'applications_id', id, 'form_filled_by_id'
    FROM applications_id WHERE form_filled_by_id IN (FROM gone_screeners)
    UNION ALL SELECT 'master_records', id, 'parent_id'
    FROM master_records WHERE parent_id IN (SELECT id FROM retired)
        AND id NOT IN (SELECT id FROM retired)
),
entries(table_name, row_key, column_name) AS (
    SELECT 'openings', id, 'questions' FROM gone_questions
    UNION ALL SELECT 'openings', id, 'required_skills'
    FROM (SELECT id, unnest(required_skills) AS entry FROM openings)
    WHERE entry.skill_id IN (FROM gone_skills)
    UNION ALL SELECT 'assessment_sessions', id, 'answers'
    FROM (SELECT id, unnest(answers) AS answer FROM assessment_sessions)
    WHERE answer.question_id IN (SELECT entry.question_id FROM gone_questions)
)
SELECT *, '*' AS column_name, 'deleted' AS effect, 1::BIGINT AS affected FROM deleted
UNION ALL SELECT *, 'set_null', 1 FROM nulled
UNION ALL SELECT *, 'entries_removed', count(*) FROM entries GROUP BY ALL
