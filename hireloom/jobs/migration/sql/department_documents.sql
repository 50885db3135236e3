-- The documents that each department requires.
SELECT department.id AS department_id, paper.id AS document_id
FROM master_records department
JOIN master_records paper ON list_contains(department.document_ids, paper.id)
WHERE department.kind = 'department' AND paper.kind = 'document'
