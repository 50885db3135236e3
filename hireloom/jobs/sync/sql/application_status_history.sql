WITH versions AS (
    SELECT airtable_id, modified_at, nullif(lower(trim(record ->> 'status', ' ')), '') AS status
    FROM {{distinct_changes}}
    WHERE source_table = 'applications_id' AND record IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY airtable_id, modified_at)
),
islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY airtable_id ORDER BY modified_at)
               - row_number() OVER (PARTITION BY airtable_id, status ORDER BY modified_at) AS island
    FROM versions
),
periods AS (
    SELECT airtable_id, status, min(modified_at) AS valid_from, count(*) AS versions
    FROM islands
    GROUP BY airtable_id, status, island
)
SELECT airtable_id, row_number() OVER in_time AS period_no, status, valid_from,
       lead(valid_from) OVER in_time AS valid_to, versions
FROM periods
WINDOW in_time AS (PARTITION BY airtable_id ORDER BY valid_from)
