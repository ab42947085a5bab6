SELECT 'sales_by_category' AS report,
       row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, r.category)::INT AS row_no,
       r.category AS label, NULL::VARCHAR AS category, total_revenue AS revenue, total_units,
       num_transactions, NULL::DECIMAL(28, 2) AS avg_revenue_per_store
FROM ($sales_by_category) r
UNION ALL
SELECT 'monthly_revenue', row_number() OVER (ORDER BY month)::INT,
       month::VARCHAR, NULL, monthly_revenue, NULL, num_transactions, NULL
FROM ($monthly_revenue)
UNION ALL
SELECT 'top_products',
       row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, product_name, category)::INT,
       product_name, category, total_revenue, total_units, NULL, NULL
FROM ($top_products)
UNION ALL
SELECT 'regional_performance',
       row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, region)::INT,
       region, NULL, total_revenue, total_units, num_transactions, avg_revenue_per_store
FROM ($regional_performance)
