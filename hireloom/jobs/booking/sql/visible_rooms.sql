WITH vendors AS (FROM master_records WHERE kind = 'vendor'),
marked AS (
    SELECT r.*, EXISTS (FROM vendors v WHERE list_contains(r.vendor_links, v.airtable_id)) AS listed
    FROM rooms r
)
SELECT v.id AS vendor_id, r.id AS room_id, r.room_name, if(r.listed, 'exclusive', 'open') AS access
FROM marked r JOIN vendors v ON NOT r.listed OR list_contains(r.vendor_links, v.airtable_id)
