WITH silent AS (
    SELECT store_id,
           unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE
               AS sale_date
    FROM stores
    EXCEPT
    SELECT store_id, sale_date FROM fact_sales
), runs AS (
    SELECT *, sale_date - row_number() OVER (PARTITION BY store_id ORDER BY sale_date)::INT AS run
    FROM silent
)
SELECT store_id, min(sale_date) AS first_day, max(sale_date) AS last_day,
       count(*)::INT AS silent_days,
       CASE WHEN first_day = DATE '2024-01-01' AND last_day = DATE '2025-12-31' THEN 'never_sold'
            WHEN first_day = DATE '2024-01-01' THEN 'leading'
            WHEN last_day = DATE '2025-12-31' THEN 'ongoing'
            ELSE 'outage' END AS kind
FROM runs
GROUP BY store_id, run
