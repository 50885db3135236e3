-- Changes with the time in their payload, if it is real and written like 2026-01-05T09:30:00Z.
SELECT *,
       record ->> if(source_table = 'screenings', 'scheduled_at', 'date_time') AS time_text,
       try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') AS parsed,
       CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = time_text THEN timezone('UTC', parsed) END
           AS sent_time
FROM {{distinct_changes}}
