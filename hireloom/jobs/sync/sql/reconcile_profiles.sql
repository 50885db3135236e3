WITH paired AS (
    SELECT airtable_id, p.id, p AS stored, c.record
    FROM profiles_database p
    FULL JOIN (FROM {{latest_changes}} WHERE source_table = 'profiles_database') c
        USING (airtable_id)
),
on_both_sides AS (FROM paired WHERE id IS NOT NULL AND record IS NOT NULL),
fields AS (
    SELECT airtable_id, record,
           unnest(['candidate_id', 'candidate_name', 'candidate_email', 'notice_period']) AS field,
           unnest([stored.candidate_id, stored.candidate_name, stored.candidate_email,
                   stored.notice_period]) AS stored_value
    FROM on_both_sides
),
sent_links AS (
    SELECT airtable_id, unnest(record ->> '$.opening_links[*]') AS link
    FROM on_both_sides WHERE json_type(record, '$.opening_links') = 'ARRAY'
),
held_links AS (
    SELECT DISTINCT b.airtable_id, o.airtable_id AS link, true AS held
    FROM on_both_sides b
    JOIN applications_id a ON a.profiles_database_id = b.id
    JOIN openings o ON o.id = a.openings_id
),
links AS (
    FROM (SELECT *, count(*) AS sent FROM sent_links WHERE link IS NOT NULL GROUP BY ALL)
    FULL JOIN held_links USING (airtable_id, link)
)
SELECT airtable_id, '*' AS field, if(id IS NULL, 'only_upstream', 'only_stored') AS difference,
       NULL::VARCHAR AS upstream_value, NULL::VARCHAR AS stored_value
FROM paired WHERE id IS NULL OR record IS NULL
UNION ALL
SELECT airtable_id, field,
       CASE WHEN (record ->> field) IS NULL THEN 'null_upstream'
            WHEN stored_value IS NULL THEN 'null_stored' ELSE 'changed' END,
       record ->> field, stored_value
FROM fields WHERE (record ->> field) IS DISTINCT FROM stored_value
UNION ALL
SELECT airtable_id, 'opening_links',
       if(bool_or(sent IS NULL OR held IS NULL), 'elements', 'repeats_only'),
       coalesce(string_agg(link, ',' ORDER BY link) FILTER (held IS NULL), ''),
       coalesce(string_agg(link, ',' ORDER BY link) FILTER (sent IS NULL), '')
FROM links
GROUP BY airtable_id
HAVING bool_or(sent IS NULL OR held IS NULL OR sent > 1)
