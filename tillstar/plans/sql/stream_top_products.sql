SELECT period_end,
       row_number() OVER (
           PARTITION BY period_end ORDER BY sum(total_amount) DESC, product_name, category
       )::INT AS place,
       product_name, category, sum(total_amount)::DECIMAL(28, 2) AS total_revenue
FROM (SELECT *, sale_date + unnest(range(7))::INT AS period_end
      FROM fact_sales JOIN products USING (product_id))
WHERE sale_date IS NOT NULL AND total_amount IS NOT NULL
GROUP BY period_end, product_name, category
QUALIFY place <= 10
