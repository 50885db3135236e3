-- The slot overrides that the rooms hold.
SELECT room_id, entry.*
FROM (SELECT id AS room_id, unnest(slot_overrides) AS entry FROM rooms)
WHERE entry.airtable_id IS NOT NULL
