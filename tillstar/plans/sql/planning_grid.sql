SELECT DATE '2026-01-01' + unnest(range(7))::INT AS sale_date, store_id, product_id
FROM (SELECT store_id, unnest((SELECT list(product_id) FROM products)) AS product_id FROM stores)
