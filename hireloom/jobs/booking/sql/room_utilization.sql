WITH planned AS (SELECT *, date_trunc('month', day)::DATE AS month_start FROM {{season_slots}}),
timed AS (SELECT room_id, coalesce(scheduled_at, legacy_date) AS starts FROM screenings),
used AS (
    SELECT t.room_id, date_trunc('month', timezone('UTC', t.starts))::DATE AS month_start,
           count(*) AS held, count(DISTINCT p.minute) AS booked,
           count(*) FILTER (p.minute IS NULL) AS astray
    FROM timed t
    LEFT JOIN planned p ON p.room_id = t.room_id AND p.minute = floor(epoch(t.starts) / 60)
    GROUP BY 1, 2
),
months AS (
    SELECT id AS room_id,
           unnest(generate_series(DATE '2025-10-01', DATE '2026-03-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM rooms
)
SELECT room_id, month_start, coalesce(offered, 0) AS slots, coalesce(held, 0) AS screenings,
       coalesce(booked, 0) AS booked_slots, coalesce(astray, 0) AS off_plan,
       booked_slots / offered AS utilization
FROM months
LEFT JOIN (SELECT room_id, month_start, count(*) AS offered FROM planned GROUP BY ALL)
    USING (room_id, month_start)
LEFT JOIN used USING (room_id, month_start)
