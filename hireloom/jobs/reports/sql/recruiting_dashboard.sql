WITH totals AS (
    SELECT CASE grouping(o.client_department_id, a.openings_id, a.vendor_id)
               WHEN 0 THEN 'vendor' WHEN 1 THEN 'opening' WHEN 3 THEN 'department' ELSE 'total'
           END AS level,
           o.client_department_id AS department_id, a.openings_id, a.vendor_id,
           count(*) AS applications, sum(a.screening_refs)::BIGINT AS screenings,
           count(DISTINCT a.profiles_database_id) AS candidates
    FROM {{application_usage}} a LEFT JOIN openings o ON o.id = a.openings_id
    GROUP BY ROLLUP (o.client_department_id, a.openings_id, a.vendor_id)
)
SELECT level, department_id, openings_id, vendor_id, d.name AS department_name, applications,
       screenings, candidates
FROM totals LEFT JOIN master_records d ON d.kind = 'department' AND d.id = department_id
WHERE applications > 0
