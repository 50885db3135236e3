SELECT session_id, opening_id, candidate_id, count(question_id) AS assigned,
       count(answer) AS answered, count(*) FILTER (answer.is_correct) AS correct,
       coalesce(sum(answer.time_spent_seconds), 0)::BIGINT AS total_time_seconds,
       avg(points) AS score, score >= 60 AS passed,
       if(score = 0, 1, ceil(score / 20))::INTEGER AS rating,
       CASE WHEN score >= 60 THEN 'proceed' WHEN score >= 40 THEN 'hold'
            WHEN score < 40 THEN 'reject' END AS recommendation
FROM {{graded_questions}}
GROUP BY session_id, opening_id, candidate_id
