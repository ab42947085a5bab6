SELECT store_id, sale_date, sum(total_amount)::DECIMAL(28, 2) AS revenue,
       sum(units_sold)::BIGINT AS total_units, count(*) AS num_transactions,
       CASE count(*) FILTER (loaded_at < TIMESTAMP '2025-12-01')
            WHEN count(*) THEN 'unchanged' WHEN 0 THEN 'inserted' ELSE 'updated' END AS action
FROM fact_sales
WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY store_id, sale_date
