SELECT rule, key_value, count(*) AS row_count, min(id) AS lowest_id
FROM {{planned_key_values}}
WHERE key_value IS NOT NULL
GROUP BY rule, key_value
HAVING row_count > 1
