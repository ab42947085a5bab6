SELECT product_name, category,
       sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
       sum(units_sold)::BIGINT AS total_units
FROM fact_sales JOIN products USING (product_id)
GROUP BY product_name, category
ORDER BY total_revenue DESC NULLS FIRST, product_name NULLS LAST, category NULLS LAST
LIMIT 10
