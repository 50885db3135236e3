WITH wanted(tables, column_name, data_type) AS (
    VALUES (['applications_id', 'screenings'], 'status_config_id', 'string'),
           (['applications_id', 'screenings'], 'pre_assessing_done', 'boolean'),
           (['applications_id', 'screenings'], 'pre_assessor_name', 'string'),
           (['applications_id', 'screenings'], 'pre_assessing_remarks', 'string'),
           (['applications_id'], 'compliance_violations', 'string'),
           (['applications_id'], 'compliance_violations_remarks', 'string'),
           (['screenings'], 'review_request_status', 'string'),
           (['screenings'], 'review_request_comments', 'string'),
           (['screenings'], 'review_requested_by', 'string'),
           (['screenings'], 'review_done_by', 'string'),
           (['screenings'], 'review_request_date', 'date'),
           (['screenings'], 'review_action_date', 'date'),
           (['screenings'], 'source', 'string')
)
SELECT table_name, column_name, data_type, stored.filled_rows IS NULL AS added, sizes.total_rows,
       coalesce(stored.filled_rows, CASE WHEN column_name = 'source' THEN sizes.total_rows END, 0)
           AS filled_rows
FROM (SELECT unnest(tables) AS table_name, column_name, data_type FROM wanted)
JOIN {{row_counts}} sizes USING (table_name)
LEFT JOIN {{column_fill}} stored USING (table_name, column_name)
