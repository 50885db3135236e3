WITH by_slot AS (
    SELECT id, event_id, room_id, scheduled_at, created_at,
           CASE WHEN slot_key IS NULL THEN id ELSE first_value(id) OVER (
               PARTITION BY slot_key ORDER BY created_at DESC NULLS FIRST, id DESC
           ) END AS survivor
    FROM screenings
),
by_event AS (
    SELECT id, room_id, scheduled_at, created_at,
           CASE WHEN event_id IS NULL THEN id ELSE first_value(id) OVER (
               PARTITION BY event_id ORDER BY created_at DESC NULLS FIRST, id DESC
           ) END AS survivor
    FROM by_slot
    WHERE by_slot.survivor = id
),
by_room AS (
    SELECT id,
           CASE WHEN room_id IS NULL OR scheduled_at IS NULL THEN id ELSE first_value(id) OVER (
               PARTITION BY room_id, scheduled_at ORDER BY created_at DESC NULLS FIRST, id DESC
           ) END AS survivor
    FROM by_event
    WHERE by_event.survivor = id
),
removed AS (
    SELECT id, 'slot_key' AS removed_by, survivor AS lost_to FROM by_slot WHERE survivor <> id
    UNION ALL SELECT id, 'event_id', survivor FROM by_event WHERE survivor <> id
    UNION ALL SELECT id, 'room_time', survivor FROM by_room WHERE survivor <> id
)
SELECT id, removed_by, lost_to FROM screenings LEFT JOIN removed USING (id)
