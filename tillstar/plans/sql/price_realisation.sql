SELECT product_id, date_trunc('month', sale_date)::DATE AS month,
       sum(listed)::DECIMAL(28, 2) AS list_value,
       sum(total_amount)::DECIMAL(28, 2) AS revenue,
       sum(total_amount)::DOUBLE / sum(listed) AS realised_share,
       count(*) FILTER (total_amount < listed * 0.95) AS rows_under,
       count(*) FILTER (total_amount > listed) AS rows_over
FROM (SELECT *, unit_price::DECIMAL(28, 2) * units_sold AS listed
      FROM fact_sales JOIN products USING (product_id))
WHERE sale_date IS NOT NULL AND total_amount IS NOT NULL AND units_sold > 0 AND unit_price > 0
GROUP BY 1, 2
