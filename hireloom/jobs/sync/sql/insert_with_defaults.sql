WITH firsts AS (
    SELECT *,
           sha256('profiles_database:' || strlen(airtable_id) || ':' || airtable_id) AS digest
    FROM {{distinct_changes}}
    WHERE source_table = 'profiles_database' AND record IS NOT NULL
      AND airtable_id NOT IN (SELECT airtable_id FROM profiles_database)
    QUALIFY change_id = min(change_id) OVER (PARTITION BY airtable_id)
)
SELECT airtable_id,
       concat_ws('-', digest[1:8], digest[9:12], digest[13:16], digest[17:20], digest[21:32]) AS id,
       record ->> 'candidate_id' AS candidate_id, record ->> 'candidate_name' AS candidate_name,
       CASE if(json_exists(record, '$.is_resigned'), lower(trim(record ->> 'is_resigned', ' ')),
               'false') WHEN 'true' THEN true WHEN 'false' THEN false END AS is_resigned,
       CASE if(json_exists(record, '$.is_draft'), lower(trim(record ->> 'is_draft', ' ')),
               'false') WHEN 'true' THEN true WHEN 'false' THEN false END AS is_draft,
       TIMESTAMPTZ '2026-04-02 00:00:00+00' AS created_at
FROM firsts
