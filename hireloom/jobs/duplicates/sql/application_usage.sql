-- Applications with the number of rows that refer to them.
SELECT a.*,
       a.profiles_database_id IS NOT NULL AND a.openings_id IS NOT NULL
           AND a.vendor_id IS NOT NULL AS grouped,
       (SELECT count(*) FROM screenings s WHERE s.application_id = a.id) AS screening_refs,
       (SELECT count(*) FROM screener_assignments x WHERE x.application_id = a.id) AS assigned
FROM applications_id a
