WITH winners AS (
    SELECT product_name, category, changed_at::DATE AS valid_from, unit_price
    FROM product_feed
    WHERE product_name IS NOT NULL AND unit_price >= 0
    QUALIFY row_number() OVER (
        PARTITION BY product_name, category, valid_from ORDER BY changed_at DESC, change_id DESC
    ) = 1
), changes AS (
    FROM winners
    QUALIFY unit_price IS DISTINCT FROM
        lag(unit_price) OVER (PARTITION BY product_name, category ORDER BY valid_from)
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_name, category ORDER BY valid_from) - 1
        AS valid_to
    FROM changes
)
SELECT h.product_name, h.category, valid_from, valid_to, h.unit_price,
       count(sale_date) AS num_transactions,
       coalesce(sum(units_sold), 0)::BIGINT AS total_units,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_revenue
FROM periods h
LEFT JOIN (FROM fact_sales JOIN products USING (product_id)) s
    ON s.product_name = h.product_name AND s.category IS NOT DISTINCT FROM h.category
    AND sale_date BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
GROUP BY ALL
