SELECT 'fact_sales' AS table_name, date_trunc('month', sale_date)::DATE AS month,
       count(*) AS row_count, sum(total_amount)::DECIMAL(28, 2) AS amount
FROM fact_sales
GROUP BY 2
UNION ALL SELECT 'stores', NULL, count(*), NULL FROM stores
UNION ALL SELECT 'products', NULL, count(*), NULL FROM products
UNION ALL SELECT 'customers', NULL, count(*), NULL FROM customers
