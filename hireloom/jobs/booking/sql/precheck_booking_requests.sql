SELECT q.request_id,
       CASE WHEN q.candidate_id || q.application_id || q.vendor_id || q.room_id IS NULL
                 OR q.scheduled_at IS NULL OR coalesce(trim(q.slot_key, ' '), '') = ''
                 THEN 'MISSING_REQUIRED_BOOKING_REFS'
            WHEN p.candidate_id IS NULL THEN 'CANDIDATE_NOT_FOUND'
            WHEN r.airtable_id IS NULL THEN 'ROOM_NOT_FOUND' END AS error,
       (SELECT first(s.id ORDER BY s.created_at NULLS FIRST, s.id) FROM screenings s
        WHERE s.application_id = q.application_id AND s.candidate_id = q.candidate_id
          AND floor(epoch(s.scheduled_at) / 60) = q.minute) AS replay_of,
       EXISTS (FROM screenings s WHERE s.slot_key = q.slot_key) AS slot_key_taken,
       EXISTS (FROM screenings s
               WHERE s.room_id = q.room_id AND floor(epoch(s.scheduled_at) / 60) = q.minute)
           AS room_minute_taken
FROM (SELECT DISTINCT *, floor(epoch(scheduled_at) / 60) AS minute FROM booking_requests) q
LEFT JOIN profiles_database p ON p.id = q.candidate_id
LEFT JOIN rooms r ON r.id = q.room_id
