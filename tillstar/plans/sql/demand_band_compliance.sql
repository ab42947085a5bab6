WITH placed AS (
    SELECT category, date_trunc('month', sale_date)::DATE AS month,
           CASE WHEN units_sold < trunc(coalesce(rule_min, 1) * coalesce(multiplier, 1)) THEN -1
                WHEN units_sold > trunc(coalesce(rule_max, 2) * coalesce(multiplier, 1)) THEN 1
                ELSE 0 END AS side
    FROM fact_sales
    JOIN products USING (product_id)
    LEFT JOIN product_mix USING (product_name)
    LEFT JOIN ($daily_demand_rules) USING (sale_date, category)
    WHERE sale_date IS NOT NULL AND units_sold > 0
)
SELECT category, month,
       count(*) FILTER (side = -1) AS rows_below,
       count(*) FILTER (side = 0) AS rows_within,
       count(*) FILTER (side = 1) AS rows_above
FROM placed
GROUP BY category, month
