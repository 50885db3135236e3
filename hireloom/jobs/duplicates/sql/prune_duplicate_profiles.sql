SELECT id, candidate_id, application_refs, screening_refs, keep_rank, group_rows,
       CASE WHEN coalesce(keep_rank, 1) = 1 THEN 'keep'
            WHEN application_refs + screening_refs = 0 THEN 'drop'
            ELSE 'blocked' END AS action
FROM {{profile_standing}}
