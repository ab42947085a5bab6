SELECT sale_date, store_id, product_id, customer_id, units_sold, total_amount,
       count(*) AS copies, count(DISTINCT loaded_at) AS loads,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       (sum(total_amount) - total_amount)::DECIMAL(28, 2) AS excess_amount
FROM fact_sales
GROUP BY sale_date, store_id, product_id, customer_id, units_sold, total_amount
HAVING count(*) > 1
