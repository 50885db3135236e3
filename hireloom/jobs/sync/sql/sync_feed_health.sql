WITH changes AS (
    SELECT c.*, epoch_us(c.received_at) - epoch_us(c.modified_at) AS lag_micros,
           (SELECT count(*) FROM sync_changes d WHERE d.change_id = c.change_id) AS delivered,
           EXISTS (
               FROM sync_changes e
               WHERE e.source_table = c.source_table AND e.airtable_id = c.airtable_id
                 AND e.change_id < c.change_id AND e.modified_at > c.modified_at
           ) AS overtaken
    FROM {{distinct_changes}} c
)
SELECT source_table, timezone('UTC', received_at)::DATE AS received_date,
       sum(delivered)::BIGINT AS deliveries, count(*) AS changes,
       count(*) FILTER (record IS NULL) AS unreadable,
       count(*) FILTER (lag_micros > 86400000000) AS late,
       count(*) FILTER (overtaken) AS out_of_order,
       floor(max(lag_micros) / 1000000)::BIGINT AS max_lag_seconds
FROM changes
GROUP BY 1, 2
