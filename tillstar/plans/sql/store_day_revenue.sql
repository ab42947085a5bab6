SELECT s.store_id, store_name, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
FROM stores s LEFT JOIN fact_sales f ON f.store_id = s.store_id AND sale_date = DATE '2025-12-06'
GROUP BY s.store_id, store_name
