WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sale_date) AS visit,
           product_id
    FROM fact_sales JOIN products USING (product_id)
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND sale_date IS NOT NULL
      AND units_sold > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS visits FROM items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_visits,
       count(*) * (SELECT max(visit) FROM items) / (a.visits * b.visits) AS lift
FROM counted a JOIN counted b ON a.visit = b.visit AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.visits, b.visits
HAVING count(*) >= 2
