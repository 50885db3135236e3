WITH held AS (
    SELECT s.*, coalesce(s.screener_id, n.resolved_id) AS held_by
    FROM screenings s
    LEFT JOIN {{resolve_screener_names}} n ON n.table_name = 'screenings' AND n.id = s.id
)
SELECT m.id AS screener_id, m.name,
       (SELECT count(*) FROM screener_assignments x WHERE x.screener_id = m.id) AS assignments,
       (SELECT count(DISTINCT x.application_id) FROM screener_assignments x
        WHERE x.screener_id = m.id) AS assigned_applications,
       count(h.id) AS screenings,
       count(*) FILTER (lower(trim(h.status, ' ')) = 'completed') AS completed,
       avg(h.interview_breadth_rating) AS avg_breadth, avg(h.interview_depth_rating) AS avg_depth,
       avg(h.overall_coverage_pct) AS avg_coverage
FROM master_records m LEFT JOIN held h ON h.held_by = m.id
WHERE m.kind = 'screener'
GROUP BY m.id, m.name
