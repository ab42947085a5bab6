WITH placed AS (
    SELECT *, date_trunc('month', sale_date)::DATE AS month
    FROM fact_sales LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id)
), totals AS (
    SELECT grouping(region) = 0 AS by_region,
           grouping(category) = 0 AS by_category,
           grouping(month) = 0 AS by_month,
           region, category, month,
           sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
           sum(units_sold)::BIGINT AS total_units,
           count(*) AS num_transactions,
           count(DISTINCT store_id) AS selling_stores,
           (sum(total_amount) * 100)::HUGEINT AS cents
    FROM placed
    GROUP BY CUBE (region, category, month)
    HAVING count(*) > 0
)
SELECT * EXCLUDE (cents),
       ((2 * cents + sign(cents) * selling_stores) // nullif(2 * selling_stores, 0) * 0.01)
           ::DECIMAL(28, 2) AS avg_revenue_per_store
FROM totals
