WITH submitted AS (
    SELECT vendor_id, min(created_at) AS since,
           bool_or(id IN (SELECT application_id FROM screenings s
                          WHERE lower(trim(s.status, ' ')) = 'completed')) AS was_screened,
           count(coalesce(client_l1_screening_at, client_l2_screening_at, client_l3_screening_at))
               > 0 AS was_interviewed,
           bool_or(lower(trim(status, ' ')) = 'selected') AS was_selected
    FROM {{application_usage}}
    WHERE grouped
    GROUP BY profiles_database_id, openings_id, vendor_id
)
SELECT vendor_id, date_trunc('month', timezone('UTC', since))::DATE AS month_start,
       count(*) AS submissions, count(*) FILTER (was_screened) AS screened,
       count(*) FILTER (was_interviewed) AS interviewed, count(*) FILTER (was_selected) AS selected,
       selected / submissions AS selection_rate
FROM submitted
GROUP BY 1, 2
