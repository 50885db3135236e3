SELECT r.candidate_id, coalesce(k.root_id, r.skill_id) AS skill_id, r.id AS rating_id,
       r.skill_id AS original_skill_id, r.self_rating, r.overall_rating,
       count(*) OVER merged AS source_rows
FROM candidate_skill_map r LEFT JOIN {{resolve_skill_aliases}} k ON k.skill_id = r.skill_id
WINDOW merged AS (PARTITION BY r.candidate_id, coalesce(k.root_id, r.skill_id))
QUALIFY row_number() OVER (merged ORDER BY r.created_at DESC NULLS LAST, r.id DESC) = 1
