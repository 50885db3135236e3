WITH versions AS (
    SELECT c.airtable_id, c.modified_at, c.record ->> 'status' AS sent, t.sent_time
    FROM {{latest_changes}} c
    JOIN {{timed_changes}} t USING (change_id)
    WHERE c.source_table = 'screenings'
),
paired AS (
    SELECT *, modified_at IS NOT NULL AND coalesce(updated_at < modified_at, true) AS applies
    FROM screenings FULL JOIN versions USING (airtable_id)
)
SELECT timezone('UTC', if(applies, sent_time, scheduled_at))::DATE AS screening_date,
       nullif(lower(trim(if(applies, sent, status), ' ')), '') AS status, count(*) AS screenings
FROM paired
GROUP BY 1, 2
