SELECT region, category, count(DISTINCT (store_id, sale_date)) AS capped_store_days,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue_before,
       coalesce(sum(new_amount), 0)::DECIMAL(28, 2) AS revenue_after,
       coalesce(sum(units_sold), 0)::BIGINT AS units_before,
       coalesce(sum(new_units), 0)::BIGINT AS units_after
FROM ($sales_before_and_after_capping)
LEFT JOIN stores USING (store_id)
LEFT JOIN products USING (product_id)
WHERE was_capped
GROUP BY region, category
