FROM (
    SELECT 'openings' AS table_name, id, airtable_id, sync_status, updated_at FROM openings
    UNION ALL
    SELECT 'profiles_database', id, airtable_id, sync_status, updated_at FROM profiles_database
)
WHERE sync_status <> 'SYNCED'
