WITH buyers AS (
    SELECT customer_id, sum(total_amount)::DECIMAL(28, 2) AS revenue
    FROM fact_sales JOIN customers USING (customer_id)
    GROUP BY customer_id
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER w AS place, sum(revenue) OVER w AS so_far,
           sum(revenue) OVER () AS total
    FROM buyers
    WINDOW w AS (ORDER BY revenue DESC, customer_id)
)
SELECT customer_id, revenue, place, so_far::DOUBLE / total AS cumulative_share,
       CASE WHEN so_far - revenue < 0.8 * total THEN 'A'
            WHEN so_far - revenue < 0.95 * total THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
