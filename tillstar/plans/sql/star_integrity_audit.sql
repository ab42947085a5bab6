WITH checks AS (
    SELECT unnest(range(1, 13)) AS number,
           unnest([
               'null_sale_date', 'null_store_id', 'null_product_id', 'null_customer_id',
               'null_units_sold', 'null_total_amount', 'unknown_store', 'unknown_product',
               'unknown_customer', 'units_below_one', 'negative_amount', 'loaded_before_sale'
           ]) AS check_name
), outcomes AS (
    SELECT total_amount, unnest(range(1, 13)) AS number,
           unnest([
               sale_date IS NULL, store_id IS NULL, product_id IS NULL, customer_id IS NULL,
               units_sold IS NULL, total_amount IS NULL,
               f.store_id IS DISTINCT FROM s.store_id,
               f.product_id IS DISTINCT FROM p.product_id,
               f.customer_id IS DISTINCT FROM c.customer_id,
               units_sold < 1, total_amount < 0, loaded_at::DATE < sale_date
           ]) AS failed
    FROM fact_sales f
    LEFT JOIN stores s USING (store_id)
    LEFT JOIN products p USING (product_id)
    LEFT JOIN customers c USING (customer_id)
)
SELECT check_name, count(*) FILTER (failed) AS failed_rows,
       coalesce(sum(total_amount) FILTER (failed), 0)::DECIMAL(28, 2) AS failed_amount
FROM checks LEFT JOIN outcomes USING (number)
GROUP BY check_name
