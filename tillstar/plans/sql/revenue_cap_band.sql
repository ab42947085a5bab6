SELECT store_id, sale_date, sum(total_amount)::DECIMAL(28, 2) AS revenue, min_cap, max_cap,
       CASE WHEN revenue < min_cap THEN 'below'
            WHEN revenue <= max_cap THEN 'within'
            WHEN revenue > max_cap THEN 'above' END AS standing
FROM fact_sales JOIN ($calendar_days) USING (sale_date)
WHERE store_id IS NOT NULL
GROUP BY store_id, sale_date, min_cap, max_cap
