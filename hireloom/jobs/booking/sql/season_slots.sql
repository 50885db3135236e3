-- Every slot from October 2025 to March 2026.
WITH open_days AS (
    SELECT r.id AS room_id, d.day::DATE AS day, r.slot_duration_minutes::BIGINT * 60 AS length,
           r.daily_start_time, r.daily_end_time
    FROM rooms r
    JOIN generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2026-03-31', INTERVAL 1 DAY) d(day)
        ON list_contains(r.days_of_week, strftime(d.day, '%a'))
    WHERE r.is_active AND r.slot_duration_minutes > 0
),
starts AS (
    SELECT *, unnest(generate_series(daily_start_time, daily_end_time - length, length)) AS begins
    FROM open_days
)
SELECT room_id, day, to_timestamp(epoch(day) + begins) AS slot_start,
       to_timestamp(epoch(day) + begins + length) AS slot_end,
       floor((epoch(day) + begins) / 60) AS minute,
       row_number() OVER (PARTITION BY room_id, day ORDER BY begins)::INTEGER AS slot_no
FROM starts
