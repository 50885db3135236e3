WITH papers AS (
    SELECT department_id, name
    FROM {{department_documents}} JOIN master_records ON id = document_id
),
applied AS (
    SELECT a.profiles_database_id AS id,
           list_sort(list_distinct(list(o.opening_id))) AS codes,
           list_sort(list_distinct(list(o.opening_id || '-' || o.job_title))) AS labels,
           list_sort(list_distinct(list(papers.name))) AS documents
    FROM applications_id a
    JOIN openings o ON o.id = a.openings_id
    LEFT JOIN papers ON papers.department_id = o.client_department_id
    GROUP BY 1
)
SELECT p.id, p.candidate_id, p.candidate_name, p.notice_period, p.cv_link, l.name AS location_name,
       v.name AS vendor_name, v.airtable_id AS vendor_airtable_id, v.poc_mail_id AS vendor_email,
       coalesce(codes, []) AS opening_codes, coalesce(labels, []) AS opening_labels,
       coalesce(documents, []) AS document_types
FROM profiles_database p
LEFT JOIN applied ON applied.id = p.id
LEFT JOIN master_records l ON l.kind = 'location' AND l.id = p.location_id
LEFT JOIN master_records v ON v.kind = 'vendor' AND v.id = p.vendors_id
