WITH paired AS (
    SELECT airtable_id, p AS stored, p.id, c.record, c.modified_at, c.first_modified_at,
           c.change_id IS NOT NULL AND coalesce(p.updated_at < c.modified_at, true) AS applies
    FROM profiles_database p
    FULL JOIN (FROM {{latest_changes}} WHERE source_table = 'profiles_database') c
        USING (airtable_id)
)
SELECT airtable_id, if(id IS NULL, 'inserted', if(applies, 'updated', 'kept')) AS action,
       id AS stored_id,
       if(applies, record ->> 'candidate_id', stored.candidate_id) AS candidate_id,
       if(applies, record ->> 'candidate_name', stored.candidate_name) AS candidate_name,
       if(applies, record ->> 'candidate_contact', stored.candidate_contact) AS candidate_contact,
       if(applies, record ->> 'candidate_email', stored.candidate_email) AS candidate_email,
       if(applies, record ->> 'notice_period', stored.notice_period) AS notice_period,
       if(id IS NULL, first_modified_at, stored.created_at) AS created_at,
       if(applies, modified_at, stored.updated_at) AS updated_at
FROM paired
