WITH incoming AS (FROM ($ingest_sales_feed) WHERE status = 'accepted')
SELECT store_id, sale_date, total_amount, 'kept' AS action
FROM fact_sales ANTI JOIN incoming USING (store_id, sale_date)
UNION ALL
SELECT store_id, sale_date, total_amount, 'replaced'
FROM incoming SEMI JOIN fact_sales USING (store_id, sale_date)
UNION ALL
SELECT store_id, sale_date, total_amount, 'added'
FROM incoming ANTI JOIN fact_sales USING (store_id, sale_date)
