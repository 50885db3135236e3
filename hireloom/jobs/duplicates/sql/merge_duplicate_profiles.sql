WITH standing AS {{profile_standing}},
ratings AS (
    SELECT p.id AS profile_id,
           row_number() OVER (
               PARTITION BY p.winner_id, r.skill_id ORDER BY p.id = p.winner_id DESC, r.id DESC
           ) = 1 AS remains
    FROM candidate_skill_map r
    JOIN standing p ON p.airtable_id = r.candidate_id
)
SELECT p.id AS loser_id, p.winner_id,
       p.application_refs AS moved_applications, p.screening_refs AS moved_screenings,
       count(*) FILTER (r.remains) AS moved_ratings,
       count(*) FILTER (NOT r.remains) AS dropped_ratings
FROM standing p
LEFT JOIN ratings r ON r.profile_id = p.id
WHERE p.keep_rank > 1
GROUP BY ALL
