WITH assortment AS (
    SELECT store_id, sale_date, unit_price::DECIMAL(28, 2) AS price,
           greatest(0, trunc(coalesce(rule_min, 1) * coalesce(multiplier, 1)))::INT AS low,
           greatest(0, trunc(coalesce(rule_max, 2) * coalesce(multiplier, 1)))::INT AS high
    FROM (SELECT DISTINCT store_id, product_id, sale_date + 7 AS sale_date FROM fact_sales)
    JOIN products USING (product_id)
    LEFT JOIN product_mix USING (product_name)
    LEFT JOIN ($daily_demand_rules) USING (sale_date, category)
    WHERE unit_price IS NOT NULL
)
SELECT store_id, sale_date AS plan_date, count(price) AS num_products,
       coalesce(sum(low), 0)::BIGINT AS low_units,
       coalesce(sum(high), 0)::BIGINT AS high_units,
       round(least(coalesce(sum(low * price * 0.95), 0), min_cap), 2)::DECIMAL(28, 2)
           AS low_revenue,
       least(coalesce(sum(high * price), 0), max_cap)::DECIMAL(28, 2) AS high_revenue
FROM (SELECT store_id, DATE '2026-01-01' + unnest(range(7))::INT AS sale_date FROM stores)
JOIN ($calendar_days) USING (sale_date)
LEFT JOIN assortment USING (store_id, sale_date)
GROUP BY store_id, sale_date, min_cap, max_cap
