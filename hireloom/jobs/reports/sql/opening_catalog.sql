SELECT o.id, o.opening_id AS opening_code, o.job_title, o.status, o.job_group, o.max_ctc_lpa,
       o.partner_recruitment_fee_pct, c.name AS client_name, d.name AS department_name,
       coalesce((
           SELECT list_sort(list_distinct(list(l.name))) FROM master_records l
           WHERE l.kind = 'location' AND list_contains(o.location_links, l.airtable_id)
       ), []) AS locations,
       coalesce(o.is_exclusive, false) AS is_exclusive
FROM openings o
LEFT JOIN master_records c ON c.kind = 'client' AND c.id = o.client_id
LEFT JOIN master_records d ON d.kind = 'department' AND d.id = o.client_department_id
