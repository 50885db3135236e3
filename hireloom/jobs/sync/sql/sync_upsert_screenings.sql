WITH versions AS (
    SELECT c.*, c.record ->> 'status' AS sent, r.id AS room,
           min(c.modified_at) OVER same_record AS first_modified_at
    FROM {{timed_changes}} c
    LEFT JOIN rooms r ON r.airtable_id = (c.record ->> 'room_link')
    WHERE c.source_table = 'screenings' AND c.record IS NOT NULL
      AND (c.time_text IS NULL OR c.sent_time IS NOT NULL)
      AND ((c.record ->> 'room_link') IS NULL OR r.id IS NOT NULL)
    WINDOW same_record AS (PARTITION BY c.airtable_id)
    QUALIFY row_number() OVER (same_record ORDER BY c.modified_at DESC, c.change_id DESC) = 1
),
paired AS (
    SELECT *, change_id IS NOT NULL AND coalesce(updated_at < modified_at, true) AS applies
    FROM screenings FULL JOIN versions USING (airtable_id)
)
SELECT airtable_id, if(id IS NULL, 'inserted', if(applies, 'updated', 'kept')) AS action,
       id AS stored_id,
       if(applies, coalesce(nullif(trim(sent, ' '), ''), sent), status) AS status,
       if(applies, sent_time, scheduled_at) AS scheduled_at,
       if(applies, room, room_id) AS room_id,
       if(id IS NULL, first_modified_at, created_at) AS created_at,
       if(applies, modified_at, updated_at) AS updated_at
FROM paired
