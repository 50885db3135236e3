-- Every stored or newly seen application with the feed applied.
WITH versions AS (
    SELECT c.*, c.record ->> 'status' AS sent, p.id AS profile, o.id AS opening, v.id AS vendor
    FROM {{latest_changes}} c
    LEFT JOIN profiles_database p ON p.airtable_id = (c.record ->> 'profile_link')
    LEFT JOIN openings o ON o.airtable_id = (c.record ->> 'opening_link')
    LEFT JOIN master_records v ON v.kind = 'vendor' AND v.airtable_id = (c.record ->> 'vendor_link')
    WHERE c.source_table = 'applications_id'
),
paired AS (
    SELECT *, change_id IS NOT NULL AND coalesce(updated_at < modified_at, true) AS applies
    FROM applications_id FULL JOIN versions USING (airtable_id)
)
SELECT airtable_id, if(id IS NULL, 'inserted', if(applies, 'updated', 'kept')) AS action,
       id AS stored_id,
       if(applies, coalesce(nullif(trim(sent, ' '), ''), sent), status) AS status,
       if(applies, profile, profiles_database_id) AS profiles_database_id,
       if(applies, opening, openings_id) AS openings_id,
       if(applies, vendor, vendor_id) AS vendor_id,
       if(id IS NULL, first_modified_at, created_at) AS created_at,
       if(applies, modified_at, updated_at) AS updated_at,
       if(applies, change_id, NULL) AS applied_change_id
FROM paired
