WITH booked AS (
    SELECT room_id, floor(epoch(scheduled_at) / 60) AS minute, count(*) AS held, min(id) AS first_id
    FROM screenings GROUP BY ALL
),
overridden AS (
    SELECT room_id, floor(epoch(date_time) / 60) AS minute,
           first(status ORDER BY updated_at DESC NULLS LAST, airtable_id DESC) AS latest
    FROM {{stored_overrides}} GROUP BY ALL
)
SELECT room_id, slot_start,
       CASE WHEN held > 0 THEN 'booked' WHEN latest = 'cancelled' THEN 'cancelled' ELSE 'free' END
           AS slot_status,
       coalesce(held, 0) AS bookings, first_id AS screening_id
FROM {{season_slots}}
LEFT JOIN booked USING (room_id, minute)
LEFT JOIN overridden USING (room_id, minute)
WHERE day >= DATE '2026-01-01'
