SELECT store_id, sale_date,
       count(*) FILTER (NOT overdue) AS num_transactions,
       coalesce(sum(total_amount) FILTER (NOT overdue), 0)::DECIMAL(28, 2) AS revenue,
       count(*) FILTER (overdue) AS overdue_rows,
       coalesce(sum(total_amount) FILTER (overdue), 0)::DECIMAL(28, 2) AS overdue_amount
FROM (SELECT *, loaded_at::DATE > sale_date + 3 AS overdue FROM fact_sales)
WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY store_id, sale_date
