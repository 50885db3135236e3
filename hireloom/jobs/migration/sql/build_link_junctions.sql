WITH links AS (
    SELECT 'opening_locations' AS junction, 'location' AS kind, id AS owner_id,
           unnest(location_links) AS link
    FROM openings
    UNION SELECT 'vendor_openings', 'vendor', id, unnest(vendor_links) FROM openings
    UNION SELECT 'room_vendors', 'vendor', id, unnest(vendor_links) FROM rooms
)
SELECT l.junction, l.owner_id, l.link, m.id AS target_id
FROM links l LEFT JOIN master_records m ON m.kind = l.kind AND m.airtable_id = l.link
WHERE l.link IS NOT NULL
