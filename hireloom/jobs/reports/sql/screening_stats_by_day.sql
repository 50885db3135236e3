SELECT timezone('UTC', scheduled_at)::DATE AS screening_date,
       nullif(lower(trim(status, ' ')), '') AS status, count(*) AS screenings
FROM screenings
GROUP BY 1, 2
