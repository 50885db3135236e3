WITH RECURSIVE skills AS (FROM master_records WHERE kind = 'skill'),
descent AS (
    SELECT id, if(parent_id IS NULL, id, NULL) AS root_id, if(parent_id IS NULL, 0, NULL) AS depth
    FROM skills
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM skills)
    UNION ALL
    SELECT s.id, d.root_id, d.depth + 1 FROM skills s JOIN descent d ON d.id = s.parent_id
)
SELECT s.id AS skill_id,
       CASE WHEN d.id IS NULL THEN 'cycle' WHEN d.depth = 0 THEN 'root'
            WHEN d.depth > 0 THEN 'alias' ELSE 'broken' END AS outcome,
       d.root_id, r.name AS root_name, d.depth
FROM skills s LEFT JOIN descent d ON d.id = s.id LEFT JOIN skills r ON r.id = d.root_id
