WITH judged AS (
    SELECT id IS NULL OR count(*) OVER (PARTITION BY id) > 1 AS primary_key,
           count(*) OVER (PARTITION BY candidate_id, skill_id) > 1 AS candidate_skill_unique,
           overall_rating NOT BETWEEN 1 AND 5 AS overall_rating_range,
           pre_screening_ai_rating NOT BETWEEN 0 AND 5 AS pre_screening_ai_rating_range,
           self_rating NOT BETWEEN 1 AND 10 AS self_rating_range
    FROM candidate_skill_map
),
counts AS (SELECT count(*) AS rows_checked, count(nullif(COLUMNS(*), false)) FROM judged)
SELECT rule, rows_checked, violations, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE rows_checked) INTO NAME rule VALUE violations)
