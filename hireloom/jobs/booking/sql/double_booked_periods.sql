WITH numbered AS (
    SELECT *,
           count(*) FILTER (id NOT IN (SELECT second_id FROM {{overlapping_screenings}}))
               OVER (PARTITION BY room_id ORDER BY starts, id) AS period
    FROM {{room_occupations}}
)
SELECT room_id, make_timestamptz(min(starts)) AS period_start,
       make_timestamptz(max(ends)) AS period_end, count(*) AS screenings,
       first(id ORDER BY starts, id) AS first_screening_id
FROM numbered
GROUP BY room_id, period
HAVING count(*) > 1
