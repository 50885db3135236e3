-- The published assessment results, without their two generated ids.
WITH results AS (
    SELECT session_id, skill_id, sum(points) AS points, count(question_id) AS questions
    FROM {{graded_questions}}
    WHERE skill_id IN (SELECT id FROM master_records WHERE kind = 'skill')
    GROUP BY session_id, skill_id
)
SELECT session_id, skill_id, s.opening_id, s.candidate_id, s.start_time, s.end_time,
       points / nullif(questions, 0) AS score_percentage, false AS reviewed,
       sum(points) OVER whole / nullif(sum(questions) OVER whole, 0) AS session_total_score,
       session_total_score >= 60 AS session_passed
FROM results
JOIN assessment_sessions s ON s.id = session_id
WINDOW whole AS (PARTITION BY session_id)
