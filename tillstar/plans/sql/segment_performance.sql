WITH totals AS (
    SELECT customer_segment, category,
           sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
           sum(units_sold)::BIGINT AS total_units,
           count(*) AS num_transactions,
           count(DISTINCT customer_id) AS buyers,
           (sum(total_amount) * 100)::HUGEINT AS cents
    FROM fact_sales JOIN customers USING (customer_id) JOIN products USING (product_id)
    GROUP BY customer_segment, category
)
SELECT * EXCLUDE (cents),
       ((2 * cents + sign(cents) * buyers) // (2 * buyers) * 0.01)::DECIMAL(28, 2)
           AS revenue_per_buyer
FROM totals
