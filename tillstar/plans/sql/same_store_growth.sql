WITH traded AS (
    SELECT store_id, region, date_trunc('month', sale_date)::DATE AS month,
           coalesce(sum(total_amount), 0) AS amount
    FROM fact_sales JOIN stores USING (store_id)
    GROUP BY ALL
    HAVING count(DISTINCT sale_date) >= 15
)
SELECT t.region, t.month, count(*) AS comparable_stores,
       sum(t.amount)::DECIMAL(28, 2) AS revenue,
       sum(p.amount)::DECIMAL(28, 2) AS prior_revenue,
       CASE WHEN sum(p.amount) > 0 THEN sum(t.amount - p.amount)::DOUBLE / sum(p.amount) END
           AS growth
FROM traded t JOIN traded p ON p.store_id = t.store_id AND p.month + INTERVAL 1 YEAR = t.month
GROUP BY t.region, t.month
