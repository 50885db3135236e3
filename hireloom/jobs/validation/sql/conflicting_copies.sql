WITH copies AS (
    SELECT 'profiles_database' AS table_name, id, ['vendor_id', vendor_id, vendors_id] AS cell
    FROM profiles_database
    UNION ALL
    SELECT 'screenings', s.id, unnest([
        ['legacy_date', strftime(timezone('UTC', s.legacy_date), '%Y-%m-%d %H:%M:%S.%f'),
                        strftime(timezone('UTC', s.scheduled_at), '%Y-%m-%d %H:%M:%S.%f')],
        ['slotkey', s.slotkey, s.slot_key],
        ['candidate_profile_id', s.candidate_profile_id, s.candidate_id],
        ['candidate_id', s.candidate_id, a.profiles_database_id],
        ['vendor_id', s.vendor_id, a.vendor_id],
        ['candidate_name', s.candidate_name, p.candidate_name],
        ['cv_link', s.cv_link, p.cv_link]
    ])
    FROM screenings s
    LEFT JOIN applications_id a ON a.id = s.application_id
    LEFT JOIN profiles_database p ON p.id = s.candidate_id
)
SELECT table_name, id, cell[1] AS column_name, cell[2] AS copy_value, cell[3] AS canonical_value,
       lower(trim(cell[2], ' ')) = lower(trim(cell[3], ' ')) AS cosmetic
FROM copies
WHERE cell[2] <> cell[3]
