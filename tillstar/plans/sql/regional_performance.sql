WITH totals AS (
    SELECT region,
           sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
           sum(units_sold)::BIGINT AS total_units,
           count(*) AS num_transactions,
           (sum(total_amount) * 100)::HUGEINT AS cents,
           count(DISTINCT store_id) AS n
    FROM fact_sales JOIN stores USING (store_id)
    GROUP BY region
)
SELECT * EXCLUDE (cents, n),
       ((2 * cents + sign(cents) * n) // (2 * n) * 0.01)::DECIMAL(28, 2) AS avg_revenue_per_store
FROM totals
ORDER BY total_revenue DESC NULLS FIRST, region NULLS LAST
