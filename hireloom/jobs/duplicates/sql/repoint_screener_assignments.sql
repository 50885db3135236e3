SELECT x.screener_id, coalesce(m.winner_id, x.application_id) AS application_id, x.role,
       min(x.assigned_at) AS assigned_at, count(*) AS source_rows, count(m.loser_id) AS moved_rows
FROM screener_assignments x
LEFT JOIN {{merge_duplicate_applications}} m ON m.loser_id = x.application_id
GROUP BY 1, 2, 3
