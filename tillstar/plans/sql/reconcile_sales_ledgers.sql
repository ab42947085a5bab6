SELECT origin, name, count(*) AS rows_noted, sum(total_amount)::DECIMAL(28, 2) AS amount_noted,
       rows_noted AS rows_stored, amount_noted AS amount_stored
FROM (
    SELECT 'batch' AS origin, date_trunc('quarter', loaded_at)::DATE::TEXT AS name, total_amount
    FROM fact_sales
    UNION ALL
    SELECT 'feed', date_trunc('month', sale_date)::DATE::TEXT, total_amount
    FROM ($ingest_sales_feed) WHERE status = 'accepted'
)
GROUP BY origin, name
