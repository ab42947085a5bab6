WITH grid AS (
    SELECT store_id,
           unnest(generate_series(DATE '2023-12-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE
               AS sale_date
    FROM stores
)
SELECT store_id, sale_date,
       coalesce(total, 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(total) OVER (w ROWS 6 PRECEDING), 0)::DECIMAL(28, 2) AS revenue_7d,
       coalesce(sum(total) OVER (w ROWS 27 PRECEDING), 0)::DECIMAL(28, 2) AS revenue_28d,
       count(d.sale_date) OVER (w ROWS 27 PRECEDING)::INT AS trading_days_28d
FROM grid LEFT JOIN ($known_store_days) d USING (store_id, sale_date)
WINDOW w AS (PARTITION BY store_id ORDER BY sale_date)
QUALIFY sale_date >= DATE '2024-01-01'
