WITH winners AS (
    FROM product_feed
    WHERE product_name IS NOT NULL AND unit_price >= 0
    QUALIFY row_number() OVER (
        PARTITION BY product_name, category ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT product_id, p.product_name, p.category, coalesce(w.unit_price, p.unit_price) AS unit_price,
       CASE WHEN w.unit_price IS NULL OR w.unit_price = p.unit_price THEN 'unchanged'
            ELSE 'updated' END AS action
FROM products p
LEFT JOIN winners w
    ON w.product_name = p.product_name AND w.category IS NOT DISTINCT FROM p.category
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY change_id),
       product_name, category, unit_price, 'inserted'
FROM winners w
ANTI JOIN products p
    ON w.product_name = p.product_name AND w.category IS NOT DISTINCT FROM p.category
