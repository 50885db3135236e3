WITH counted AS (
    SELECT m.id, m.kind,
           (SELECT count(*) FROM profiles_database WHERE m.id IN (vendors_id, location_id))
               AS profile_refs,
           (SELECT count(*) FROM applications_id WHERE m.id IN (vendor_id, form_filled_by_id))
               AS application_refs,
           (SELECT count(*) FROM screenings WHERE m.id IN (vendor_id, screener_id))
               AS screening_refs,
           (SELECT count(*) FROM screener_assignments WHERE m.id = screener_id) AS assignment_refs,
           (SELECT count(*) FROM candidate_skill_map WHERE m.id = skill_id) AS rating_refs,
           (SELECT count(*) FROM openings WHERE m.id IN (client_id, client_department_id))
               AS opening_refs
    FROM master_records m
)
SELECT *,
       profile_refs + application_refs + screening_refs + assignment_refs + rating_refs
           + opening_refs = 0 AS unused
FROM counted
