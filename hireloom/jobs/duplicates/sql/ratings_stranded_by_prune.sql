SELECT r.id AS rating_id, r.skill_id, p.id AS profile_id, p.candidate_id AS candidate_code,
       p.winner_id AS survivor_id,
       EXISTS (
           SELECT 1 FROM candidate_skill_map own
           WHERE own.candidate_id = w.airtable_id AND own.skill_id = r.skill_id
       ) AS survivor_has_skill
FROM {{profile_standing}} p
JOIN candidate_skill_map r ON r.candidate_id = p.airtable_id
JOIN profiles_database w ON w.id = p.winner_id
WHERE p.keep_rank > 1 AND p.application_refs + p.screening_refs = 0
