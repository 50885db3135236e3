WITH judged AS (
    SELECT id, selected_id, event_type,
           first_value(id) OVER (
               PARTITION BY selected_id, event_type ORDER BY updated_at DESC NULLS LAST, id DESC
           ) AS latest,
           CASE WHEN selected_id IS NULL OR event_type IS NULL THEN 'missing_value'
                WHEN event_type NOT IN {{onboarding_milestones}} THEN 'bad_type'
                WHEN selected_id NOT IN (SELECT id FROM applications_id) THEN 'no_owner'
           END AS fault
    FROM onboarding_events
)
SELECT id, selected_id, event_type,
       coalesce(fault, if(id = latest, 'kept', 'duplicate')) AS outcome,
       if(fault IS NULL AND id <> latest, latest, NULL) AS lost_to
FROM judged
