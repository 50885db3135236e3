SELECT * EXCLUDE (applied_change_id) FROM {{upserted_applications}}
