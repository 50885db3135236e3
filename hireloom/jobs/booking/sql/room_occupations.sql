-- When each screening with a room and a time starts and ends, in microseconds.
SELECT s.id, s.room_id, epoch_us(coalesce(s.scheduled_at, s.legacy_date)) AS starts,
       starts + if(r.slot_duration_minutes > 0, r.slot_duration_minutes, 30) * 60000000::BIGINT
           AS ends
FROM screenings s JOIN rooms r ON r.id = s.room_id
WHERE starts IS NOT NULL
