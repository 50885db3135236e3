WITH cells AS (
    SELECT change_id, airtable_id, record,
           nullif(trim(record ->> 'ctc_lpa', ' '), '') AS pay,
           nullif(trim(record ->> 'last_working_day', ' '), '') AS last_day,
           nullif(lower(trim(record ->> 'is_resigned', ' ')), '') AS resigned
    FROM {{distinct_changes}}
    WHERE source_table = 'profiles_database'
)
SELECT change_id, airtable_id,
       record ->> 'candidate_id' AS candidate_id, record ->> 'candidate_name' AS candidate_name,
       CASE WHEN regexp_full_match(pay, '[0-9]{1,6}(\.[0-9]{1,2})?')
            THEN try_cast(pay AS DECIMAL(8, 2)) END AS ctc_lpa,
       CASE WHEN regexp_full_match(last_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(last_day AS DATE) END AS last_working_day,
       CASE resigned WHEN 'true' THEN true WHEN 'false' THEN false END AS is_resigned,
       if(record IS NULL, ['payload'], [])
           || if(pay IS NOT NULL AND ctc_lpa IS NULL, ['ctc_lpa'], [])
           || if(resigned IS NOT NULL AND is_resigned IS NULL, ['is_resigned'], [])
           || if(last_day IS NOT NULL AND last_working_day IS NULL, ['last_working_day'], [])
           AS errors
FROM cells
