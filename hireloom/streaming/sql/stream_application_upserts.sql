SELECT * EXCLUDE (action, created_at) FROM {{upserted_applications}}
