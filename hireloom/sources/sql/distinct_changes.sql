-- Each change once. Its record is the payload if that is a complete JSON object, else null.
SELECT DISTINCT *,
       CASE WHEN json_valid(payload) THEN
           CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
       END AS record
FROM sync_changes
