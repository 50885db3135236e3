WITH RECURSIVE identifiers AS (
    SELECT id, 'code' AS sort, candidate_id AS value FROM profiles_database
    UNION ALL SELECT id, 'phone', phone FROM {{profile_phones}}
    UNION ALL SELECT id, 'email', lower(trim(candidate_email, ' ')) FROM profiles_database
),
telling AS (
    SELECT * FROM identifiers
    WHERE value <> ''
    QUALIFY count(*) OVER (PARTITION BY sort, value) <= 20
),
links AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM telling a JOIN telling b USING (sort, value)
    WHERE a.id <> b.id
),
reachable AS (
    SELECT id, id AS member FROM profiles_database
    UNION
    SELECT r.id, l.other FROM reachable r JOIN links l ON l.one = r.member
)
SELECT id, min(member) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY id
