SELECT row_number() OVER (ORDER BY min(change_id)) AS product_key,
       product_name, category, min(change_id) AS first_change_id
FROM product_feed
WHERE product_name IS NOT NULL
GROUP BY product_name, category
