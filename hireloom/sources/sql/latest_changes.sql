-- The latest readable change of each record.
SELECT *, min(modified_at) OVER same_record AS first_modified_at
FROM {{distinct_changes}}
WHERE record IS NOT NULL
WINDOW same_record AS (PARTITION BY source_table, airtable_id)
QUALIFY row_number() OVER (same_record ORDER BY modified_at DESC, change_id DESC) = 1
