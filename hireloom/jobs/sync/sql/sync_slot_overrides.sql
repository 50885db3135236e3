WITH versions AS (
    SELECT c.airtable_id, c.modified_at, c.sent_time, c.record ->> 'status' AS sent, r.id AS room
    FROM {{timed_changes}} c
    LEFT JOIN rooms r ON r.airtable_id = (c.record ->> 'room_link')
    WHERE c.source_table = 'screening_slot_overrides' AND c.record IS NOT NULL
      AND (sent IS NULL OR sent IN ('cancelled', 'reopened'))
      AND (c.time_text IS NULL OR c.sent_time IS NOT NULL)
      AND ((c.record ->> 'room_link') IS NULL OR r.id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY c.airtable_id ORDER BY c.modified_at DESC, c.change_id DESC
    ) = 1
),
paired AS (
    SELECT *, modified_at IS NOT NULL AND coalesce(updated_at < modified_at, true) AS applies
    FROM {{stored_overrides}} FULL JOIN versions USING (airtable_id)
)
SELECT airtable_id, if(room_id IS NULL, 'inserted', if(applies, 'updated', 'kept')) AS action,
       if(applies, room, room_id) AS room_id,
       if(applies, sent_time, date_time) AS date_time,
       if(applies, sent, status) AS status,
       if(applies, TIMESTAMPTZ '2026-04-02 00:00:00+00', updated_at) AS updated_at
FROM paired
