WITH vendors AS (FROM master_records WHERE kind = 'vendor'),
uses AS (
    SELECT 'applications_id' AS table_name, a.id, a.vendor_id, o.id AS target_id, o.vendor_links
    FROM applications_id a JOIN openings o ON o.id = a.openings_id AND o.is_exclusive
    UNION ALL
    SELECT 'screenings', s.id, s.vendor_id, r.id, r.vendor_links
    FROM screenings s JOIN rooms r ON r.id = s.room_id
),
judged AS (
    SELECT table_name, u.id, vendor_id, v.name AS vendor_name, target_id,
           (SELECT count(*) FROM vendors l WHERE list_contains(u.vendor_links, l.airtable_id))
               AS listed_vendors
    FROM uses u JOIN vendors v ON v.id = u.vendor_id
    WHERE NOT coalesce(list_contains(u.vendor_links, v.airtable_id), false)
)
FROM judged WHERE table_name = 'applications_id' OR listed_vendors > 0
