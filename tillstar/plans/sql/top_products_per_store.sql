SELECT store_id,
       row_number() OVER (
           PARTITION BY store_id ORDER BY sum(total_amount) DESC, product_name, category
       )::INT AS place,
       product_name, category,
       sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
       sum(units_sold)::BIGINT AS total_units
FROM fact_sales JOIN stores USING (store_id) JOIN products USING (product_id)
WHERE total_amount IS NOT NULL
GROUP BY store_id, product_name, category
QUALIFY place <= 10
