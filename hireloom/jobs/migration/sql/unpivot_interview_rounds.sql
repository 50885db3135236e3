FROM (
    SELECT id AS application_id, 'pre_l1' AS round_type, pre_l1_date_and_time AS scheduled_at,
           NULL::VARCHAR AS meeting_link
    FROM applications_id
    UNION ALL SELECT id, 'l1', client_l1_screening_at, client_l1_meeting_link FROM applications_id
    UNION ALL SELECT id, 'l2', client_l2_screening_at, client_l2_meeting_link FROM applications_id
    UNION ALL SELECT id, 'l3', client_l3_screening_at, client_l3_meeting_link FROM applications_id
)
WHERE scheduled_at IS NOT NULL
