WITH keyed AS (
    SELECT id, kind, created_at,
           CASE WHEN kind = 'user' THEN name
                ELSE nullif(regexp_replace(lower(trim(name, ' ')), ' +', ' ', 'g'), '')
           END AS name_key
    FROM master_records
    WHERE kind IN ('user', 'location')
),
judged AS (
    SELECT id, kind, name_key,
           CASE WHEN name_key IS NULL THEN id ELSE first_value(id) OVER (
               PARTITION BY kind, name_key ORDER BY created_at DESC NULLS FIRST, id DESC
           ) END AS survivor_id
    FROM keyed
)
SELECT j.*,
       CASE WHEN kind = 'location' AND survivor_id <> j.id
            THEN (SELECT count(*) FROM profiles_database p WHERE p.location_id = j.id)
            ELSE 0 END AS moved_profiles,
       CASE WHEN kind = 'location' AND survivor_id <> j.id
            THEN (SELECT count(*)
                  FROM master_records m
                  JOIN openings o ON list_contains(o.location_links, m.airtable_id)
                  WHERE m.id = j.id)
            ELSE 0 END AS moved_openings
FROM judged j
