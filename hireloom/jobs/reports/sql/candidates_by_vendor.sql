WITH ties AS (
    SELECT vendors_id AS vendor_id, id AS profile_id FROM profiles_database
    UNION SELECT vendor_id, profiles_database_id FROM applications_id
)
SELECT t.vendor_id, t.profile_id, v.name AS vendor_name, p.candidate_name,
       p.vendors_id IS NOT DISTINCT FROM t.vendor_id AS owns, count(a.id) AS applications,
       count(DISTINCT a.openings_id) AS opening_count, max(a.created_at) AS last_applied_at
FROM ties t
JOIN master_records v ON v.kind = 'vendor' AND v.id = t.vendor_id
JOIN profiles_database p ON p.id = t.profile_id
LEFT JOIN applications_id a ON a.vendor_id = t.vendor_id AND a.profiles_database_id = t.profile_id
GROUP BY 1, 2, 3, 4, 5
