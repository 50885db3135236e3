WITH placed AS (
    SELECT id, screening_refs, assigned,
           CASE WHEN grouped THEN row_number() OVER (
               duplicates ORDER BY screening_refs DESC, created_at DESC NULLS FIRST, id DESC
           ) END AS keep_rank,
           CASE WHEN grouped THEN count(*) OVER duplicates END AS group_rows
    FROM {{application_usage}}
    WINDOW duplicates AS (PARTITION BY profiles_database_id, openings_id, vendor_id)
)
SELECT id, screening_refs, keep_rank, group_rows,
       CASE WHEN coalesce(keep_rank, 1) = 1 THEN 'keep'
            WHEN screening_refs = 0 THEN 'drop'
            ELSE 'blocked' END AS action,
       CASE WHEN action = 'drop' THEN assigned ELSE 0 END AS deleted_assignments
FROM placed
