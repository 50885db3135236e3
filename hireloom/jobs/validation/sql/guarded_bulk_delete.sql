WITH withdrawn AS (FROM {{application_usage}} WHERE lower(trim(status, ' ')) = 'withdrawn'),
targets AS (
    SELECT 'withdrawn_applications' AS request, id, screening_refs AS blockers, assigned
    FROM withdrawn
    UNION ALL
    SELECT 'unscreened_withdrawn_applications', id, 0, assigned
    FROM withdrawn WHERE screening_refs = 0
    UNION ALL
    SELECT 'draft_profiles', id, application_refs + screening_refs, 0
    FROM {{profile_standing}} JOIN profiles_database USING (id) WHERE is_draft
),
judged AS (SELECT *, max(blockers) OVER (PARTITION BY request) = 0 AS deleted FROM targets)
SELECT request, id, blockers, deleted, if(deleted, assigned, 0) AS deleted_assignments FROM judged
