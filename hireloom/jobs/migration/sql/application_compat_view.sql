SELECT id, airtable_id, openings_id AS opening_id, profiles_database_id AS candidate_profile_id,
       vendor_id, status, created_at
FROM applications_id
