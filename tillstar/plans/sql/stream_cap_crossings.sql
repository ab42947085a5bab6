SELECT store_id, sale_date, revenue_cap, min(loaded_at) AS crossed_at,
       arg_min(so_far, loaded_at)::DECIMAL(28, 2) AS revenue_at_crossing
FROM (SELECT *, sum(total_amount) OVER (PARTITION BY store_id, sale_date ORDER BY loaded_at)
                    AS so_far
      FROM fact_sales JOIN store_day_caps USING (store_id, sale_date))
WHERE so_far > 0 AND so_far > revenue_cap
GROUP BY store_id, sale_date, revenue_cap
