SELECT store_id, sale_date, action, count(*) AS num_transactions,
       sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM ($restated_sales)
GROUP BY store_id, sale_date, action
