WITH required AS (SELECT DISTINCT id, unnest(required_skills).skill_id AS skill_id FROM openings),
rated AS (
    SELECT a.openings_id, p.id AS profile_id, count(*) AS rated_skills,
           sum(r.overall_rating)::BIGINT AS rating_sum
    FROM (SELECT DISTINCT openings_id, profiles_database_id FROM applications_id) a
    JOIN profiles_database p ON p.id = a.profiles_database_id
    JOIN required k ON k.id = a.openings_id
    JOIN candidate_skill_map r ON r.candidate_id = p.airtable_id AND r.skill_id = k.skill_id
    WHERE r.overall_rating BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT openings_id, profile_id,
       row_number() OVER (
           PARTITION BY openings_id ORDER BY rating_sum DESC, rated_skills DESC, profile_id
       )::INTEGER AS shortlist_rank,
       rated_skills, rating_sum
FROM rated
QUALIFY shortlist_rank <= 10
