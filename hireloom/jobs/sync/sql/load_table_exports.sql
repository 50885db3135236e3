SELECT unnest(['parquet', 'csv', 'tsv', 'json']) AS file_format, id, scheduled_at, slot_key, status,
       transcript, question_wise_assessment, overall_coverage_pct, created_at
FROM screenings
