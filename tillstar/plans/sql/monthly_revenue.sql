SELECT date_trunc('month', sale_date)::DATE AS month,
       sum(total_amount)::DECIMAL(28, 2) AS monthly_revenue,
       count(*) AS num_transactions
FROM fact_sales
GROUP BY 1
ORDER BY 1 NULLS LAST
