WITH timed AS (
    SELECT s.id AS screening_id, s.room_id, r.* EXCLUDE (id),
           date_trunc('minute', coalesce(scheduled_at, legacy_date)) AS instant,
           timezone('Europe/London', instant) AS clock,
           hour(clock) * 60 + minute(clock) AS minute_of_day
    FROM screenings s JOIN rooms r ON r.id = s.room_id
),
overrides AS (
    SELECT id AS room_id, date_trunc('minute', entry.date_time) AS instant, entry.status
    FROM (SELECT id, unnest(slot_overrides) AS entry FROM rooms)
    QUALIFY row_number() OVER (
        PARTITION BY id, instant ORDER BY entry.updated_at DESC NULLS LAST, entry.airtable_id DESC
    ) = 1
),
judged AS (
    SELECT *, if(slot_duration_minutes > 0, slot_duration_minutes * 60::BIGINT, NULL) AS length,
           list_contains(days_of_week, strftime(clock, '%a'))
           AND list_contains(
               [start // 60 FOR start IN range(daily_start_time, daily_end_time - length + 1, length)],
               minute_of_day)
           AND timezone('Europe/London', instant - INTERVAL 1 HOUR) <> clock AS starts_slot
    FROM timed LEFT JOIN overrides USING (room_id, instant)
    WHERE instant IS NOT NULL
)
SELECT screening_id, room_id, strftime(clock, '%Y-%m-%d %H:%M') AS local_time,
       date_diff('minute', timezone('UTC', instant), clock)::INTEGER AS utc_offset_minutes,
       CASE WHEN is_active IS NOT TRUE THEN 'inactive_room'
            WHEN starts_slot IS NOT TRUE THEN 'off_plan'
            WHEN status = 'cancelled' THEN 'cancelled_slot' END AS breach
FROM judged
WHERE breach IS NOT NULL
