SELECT s.id AS screener_id, s.airtable_id, s.name, s.status, count(u.id) AS accounts,
       coalesce(list(u.name ORDER BY u.name) FILTER (u.name IS NOT NULL), []) AS usernames,
       list_sort(list_distinct(list(u.category))) AS roles
FROM master_records s LEFT JOIN master_records u ON u.kind = 'user' AND u.parent_id = s.id
WHERE s.kind = 'screener'
GROUP BY s.id, s.airtable_id, s.name, s.status
