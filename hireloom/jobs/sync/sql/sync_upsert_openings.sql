WITH accepted AS (
    SELECT *, record ->> 'status' AS sent, lower(trim(record ->> 'is_exclusive', ' ')) AS flag
    FROM {{distinct_changes}}
    WHERE source_table = 'openings' AND record IS NOT NULL
      AND coalesce(flag IN ('true', 'false', 'yes', 'no'), true)
),
versions AS (
    SELECT *, min(modified_at) OVER same_record AS first_modified_at
    FROM accepted
    WINDOW same_record AS (PARTITION BY airtable_id)
    QUALIFY row_number() OVER (same_record ORDER BY modified_at DESC, change_id DESC) = 1
),
flags AS (
    SELECT airtable_id, modified_at AS flagged_at, flag IN ('true', 'yes') AS last_flag
    FROM accepted
    WHERE flag IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airtable_id ORDER BY modified_at DESC, change_id DESC) = 1
),
paired AS (
    SELECT *, change_id IS NOT NULL AND coalesce(updated_at < modified_at, true) AS applies,
           flagged_at IS NOT NULL AND coalesce(updated_at < flagged_at, true) AS flag_applies
    FROM openings FULL JOIN versions USING (airtable_id) LEFT JOIN flags USING (airtable_id)
)
SELECT airtable_id, if(id IS NULL, 'inserted', if(applies, 'updated', 'kept')) AS action,
       id AS stored_id,
       if(applies, coalesce(nullif(trim(sent, ' '), ''), sent), status) AS status,
       if(flag_applies, last_flag, is_exclusive) AS is_exclusive,
       if(id IS NULL, first_modified_at, created_at) AS created_at,
       if(applies, modified_at, updated_at) AS updated_at
FROM paired
