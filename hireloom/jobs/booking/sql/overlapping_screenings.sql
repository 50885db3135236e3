WITH held AS {{room_occupations}}
SELECT a.id AS first_id, b.id AS second_id, a.room_id,
       (b.starts - a.starts) // 1000000 AS gap_seconds,
       floor(a.starts / 60000000) = floor(b.starts / 60000000) AS same_minute
FROM held a JOIN held b ON a.room_id = b.room_id AND b.starts >= a.starts AND b.starts < a.ends
WHERE a.starts < b.starts OR a.id < b.id
