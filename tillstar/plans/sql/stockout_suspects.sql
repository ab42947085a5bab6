WITH dated AS (FROM fact_sales WHERE store_id IS NOT NULL AND sale_date IS NOT NULL),
trading AS (SELECT DISTINCT store_id, sale_date FROM dated),
regular AS (
    SELECT store_id, product_id, sale_date AS last_sold, lead(sale_date) OVER w AS next_sold,
           count(*) OVER (w RANGE INTERVAL 27 DAY PRECEDING)::INT AS selling_days
    FROM (SELECT DISTINCT store_id, product_id, sale_date
          FROM dated WHERE product_id IS NOT NULL AND units_sold > 0)
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY sale_date)
    QUALIFY selling_days >= 10
)
SELECT store_id, product_id, last_sold, next_sold, selling_days, count(*)::INT AS missed_days
FROM regular JOIN trading USING (store_id)
WHERE sale_date > last_sold AND (next_sold IS NULL OR sale_date < next_sold)
GROUP BY ALL
HAVING count(*) >= 10
