WITH cut AS (
    SELECT DISTINCT line_id, [trim(field, ' ') FOR field IN string_split(line, ',')] AS f
    FROM sales_feed
), parsed AS (
    SELECT line_id,
           TRY_CAST(f[1] AS DATE) AS sale_date,
           TRY_CAST(f[2] AS BIGINT) AS store_id,
           TRY_CAST(f[3] AS BIGINT) AS product_id,
           TRY_CAST(f[4] AS BIGINT) AS customer_id,
           TRY_CAST(f[5] AS INT) AS units_sold,
           TRY_CAST(f[6] AS DECIMAL(18, 2)) AS total_amount
    FROM cut
    WHERE regexp_full_match(
              array_to_string(f, ','),
              '\d{4}-\d\d?-\d\d?,-?\d+,-?\d+,(-?\d+)?,-?\d+,-?\d+(\.\d\d?)?')
      AND year(sale_date) > 0 AND store_id IS NOT NULL AND product_id IS NOT NULL
      AND (customer_id IS NOT NULL OR f[4] = '')
      AND units_sold IS NOT NULL AND total_amount IS NOT NULL
)
SELECT line_id,
       CASE WHEN f IS NULL OR len(f) <> 6 THEN 'bad_shape'
            WHEN sale_date IS NULL THEN 'bad_value'
            WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
            WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
                THEN 'unknown_customer'
            ELSE 'accepted' END AS status,
       parsed.* EXCLUDE (line_id)
FROM cut LEFT JOIN parsed USING (line_id)
