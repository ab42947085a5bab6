WITH totals AS (
    SELECT region, date_trunc('month', sale_date)::DATE AS month,
           sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
           sum(units_sold)::BIGINT AS total_units,
           count(*) AS num_transactions,
           count(DISTINCT store_id) AS selling_stores,
           (sum(total_amount) * 100)::HUGEINT AS cents
    FROM fact_sales JOIN stores USING (store_id)
    WHERE sale_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT * EXCLUDE (cents),
       ((2 * cents + sign(cents) * selling_stores) // (2 * selling_stores) * 0.01)::DECIMAL(28, 2)
           AS avg_revenue_per_store
FROM totals
