-- Profiles with the digits of their phone, null if there are none.
SELECT *,
       nullif(regexp_replace(regexp_replace(candidate_contact, '\.0+$', ''), '[^0-9]', '', 'g'), '')
           AS phone
FROM profiles_database
