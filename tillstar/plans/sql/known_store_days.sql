SELECT store_id, sale_date, sum(total_amount)::DECIMAL(28, 2) AS total
FROM fact_sales JOIN stores USING (store_id)
WHERE sale_date IS NOT NULL
GROUP BY store_id, sale_date
