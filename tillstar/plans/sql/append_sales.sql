SELECT batch_start, count(*) AS rows_written, sum(total_amount)::DECIMAL(28, 2) AS amount_written,
       sum(count(*)) OVER (ORDER BY batch_start)::BIGINT AS rows_stored
FROM (SELECT date_trunc('quarter', loaded_at)::DATE AS batch_start, total_amount FROM fact_sales)
GROUP BY batch_start
