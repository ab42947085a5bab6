SELECT category,
       sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
       sum(units_sold)::BIGINT AS total_units,
       count(*) AS num_transactions
FROM fact_sales JOIN products USING (product_id)
GROUP BY category
ORDER BY total_revenue DESC NULLS FIRST, category NULLS LAST
