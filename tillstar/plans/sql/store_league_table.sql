WITH months AS (
    SELECT store_id, date_trunc('month', sale_date)::DATE AS month, region,
           coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM fact_sales JOIN stores USING (store_id)
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY region, month ORDER BY revenue DESC)::INT AS region_rank,
           sum(revenue) OVER (PARTITION BY region, month) AS region_revenue
    FROM months
)
SELECT r.store_id, r.month, r.region, r.revenue, r.region_rank,
       CASE WHEN r.region_revenue > 0 THEN r.revenue::DOUBLE / r.region_revenue END AS region_share,
       p.region_rank - r.region_rank AS places_gained
FROM ranked r LEFT JOIN ranked p ON p.store_id = r.store_id AND p.month + INTERVAL 1 MONTH = r.month
