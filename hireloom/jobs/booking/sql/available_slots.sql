SELECT vendor_id, room_id, slot_start, slot_end
FROM {{season_slots}}
JOIN {{booking_grid}} USING (room_id, slot_start)
JOIN {{visible_rooms}} USING (room_id)
WHERE slot_status = 'free' AND day IN (DATE '2026-03-16', DATE '2026-03-17')
