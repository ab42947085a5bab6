WITH sold AS (
    FROM fact_sales JOIN products USING (product_id) JOIN ($calendar_days) USING (sale_date)
    WHERE store_id IS NOT NULL
), classes AS (
    SELECT day_type, season, is_festival, count(DISTINCT (store_id, sale_date)) AS store_days
    FROM sold
    GROUP BY ALL
), totals AS (
    SELECT category, day_type, season, is_festival, store_days,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM sold JOIN classes USING (day_type, season, is_festival)
    GROUP BY ALL
), ordinary AS (
    FROM totals WHERE day_type = 'weekday' AND season = 'normal' AND NOT is_festival AND revenue > 0
)
SELECT t.*, (t.revenue::DOUBLE / t.store_days) / (o.revenue::DOUBLE / o.store_days) AS uplift
FROM totals t LEFT JOIN ordinary o ON o.category IS NOT DISTINCT FROM t.category
