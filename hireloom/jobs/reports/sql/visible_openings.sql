SELECT v.id AS vendor_id, c.id AS openings_id, c.opening_code, c.job_title, c.department_name,
       c.locations, c.is_exclusive
FROM {{opening_catalog}} c
JOIN openings o ON o.id = c.id
JOIN (FROM master_records WHERE kind = 'vendor') v
    ON NOT c.is_exclusive OR list_contains(o.vendor_links, v.airtable_id)
