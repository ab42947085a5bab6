WITH purchases AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE
                  AS cohort_month
    FROM fact_sales JOIN customers USING (customer_id)
    WHERE sale_date IS NOT NULL AND total_amount > 0
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       sum(total_amount)::DECIMAL(28, 2) AS revenue,
       active_customers / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
