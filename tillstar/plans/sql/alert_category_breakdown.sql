WITH parts AS (
    SELECT check_date, a.store_id, category,
           coalesce(sum(total_amount) FILTER (sale_date = check_date), 0)::DECIMAL(28, 2)
               AS revenue,
           coalesce(sum(total_amount) FILTER (sale_date < check_date), 0)::DECIMAL(28, 2)
               AS last_week
    FROM (SELECT check_date, store_id, unnest([check_date, check_date - 7]) AS sale_date
          FROM ($anomaly_backfill) WHERE method = 2) a
    JOIN fact_sales USING (store_id, sale_date)
    LEFT JOIN products USING (product_id)
    GROUP BY check_date, a.store_id, category
)
SELECT *, (revenue - last_week)::DECIMAL(28, 2) AS difference,
       rank() OVER (PARTITION BY check_date, store_id ORDER BY revenue - last_week)::INT
           AS loss_rank
FROM parts
