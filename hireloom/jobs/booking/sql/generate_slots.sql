SELECT room_id, slot_start, slot_end, slot_no FROM {{season_slots}} WHERE day >= DATE '2026-01-01'
