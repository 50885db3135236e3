SELECT kind || 's' AS list_name, airtable_id AS public_id, name,
       row_number() OVER (PARTITION BY kind ORDER BY lower(name), airtable_id)::INTEGER
           AS list_position
FROM master_records
WHERE (kind = 'location' OR kind = 'screener' AND lower(trim(status, ' ')) = 'active')
  AND trim(name, ' ') <> '' AND airtable_id IS NOT NULL
