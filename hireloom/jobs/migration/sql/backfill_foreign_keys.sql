WITH gaps AS (
    SELECT 'applications_id' AS table_name, id, airtable_id, 'profiles_database_id' AS column_name,
           'profile_link' AS member
    FROM applications_id WHERE profiles_database_id IS NULL
    UNION ALL SELECT 'applications_id', id, airtable_id, 'openings_id', 'opening_link'
    FROM applications_id WHERE openings_id IS NULL
    UNION ALL SELECT 'applications_id', id, airtable_id, 'vendor_id', 'vendor_link'
    FROM applications_id WHERE vendor_id IS NULL
    UNION ALL SELECT 'screenings', id, airtable_id, 'room_id', 'room_link'
    FROM screenings WHERE room_id IS NULL
),
parents AS (
    SELECT 'profile_link' AS member, airtable_id, id FROM profiles_database
    UNION ALL SELECT 'opening_link', airtable_id, id FROM openings
    UNION ALL SELECT 'vendor_link', airtable_id, id FROM master_records WHERE kind = 'vendor'
    UNION ALL SELECT 'room_link', airtable_id, id FROM rooms
),
linked AS (
    SELECT g.*, c.change_id, c.record ->> g.member AS link
    FROM gaps g
    LEFT JOIN {{latest_changes}} c
        ON c.source_table = g.table_name AND c.airtable_id = g.airtable_id
)
SELECT l.table_name, l.id, l.column_name,
       CASE WHEN l.change_id IS NULL THEN 'no_version' WHEN l.link IS NULL THEN 'no_link'
            WHEN p.id IS NULL THEN 'unknown_link' ELSE 'filled' END AS outcome,
       p.id AS new_value
FROM linked l LEFT JOIN parents p ON p.member = l.member AND p.airtable_id = l.link
