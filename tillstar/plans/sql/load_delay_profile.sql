WITH delays AS (
    SELECT store_id, total_amount, (loaded_at::DATE - sale_date)::INT AS delay,
           loaded_at >= sale_date + INTERVAL 30 HOUR AS late
    FROM fact_sales
    WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT store_id, count(*) AS num_rows, count(*) FILTER (late) AS late_rows,
       coalesce(sum(total_amount) FILTER (late), 0)::DECIMAL(28, 2) AS late_amount,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY store_id
