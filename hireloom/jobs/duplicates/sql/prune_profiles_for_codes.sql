WITH marked AS (
    SELECT *, coalesce(candidate_id IN ('CD100000', 'CD000000'), false) AS chosen
    FROM {{prune_duplicate_profiles}}
)
SELECT id, candidate_id, CASE WHEN chosen THEN keep_rank END AS keep_rank
FROM marked
WHERE NOT (chosen AND action = 'drop')
