SELECT phone, count(*) AS profiles, count(DISTINCT candidate_id) AS candidate_codes,
       count(DISTINCT vendors_id) AS vendor_count, count(DISTINCT vendors_id) > 1 AS cross_vendor,
       first(id ORDER BY created_at NULLS LAST, id) AS first_profile_id
FROM {{profile_phones}}
WHERE phone IS NOT NULL
GROUP BY phone
HAVING count(*) > 1
