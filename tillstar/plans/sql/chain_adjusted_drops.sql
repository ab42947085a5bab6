WITH daily AS ($known_store_days), pairs AS (
    SELECT check_date, store_id, coalesce(n.total, 0) AS revenue, coalesce(b.total, 0) AS last_week
    FROM (SELECT store_id, sale_date AS check_date, total FROM daily) n
    FULL JOIN (SELECT store_id, sale_date + 7 AS check_date, total FROM daily) b
        USING (store_id, check_date)
), others AS (
    SELECT *, sum(revenue) OVER w - revenue AS a, sum(last_week) OVER w - last_week AS b
    FROM pairs
    WINDOW w AS (PARTITION BY check_date)
)
SELECT check_date, store_id, revenue, last_week,
       last_week::DOUBLE * a / b AS expected, (revenue - expected) / expected AS pct_change
FROM others
WHERE check_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
  AND last_week > 0 AND a > 0 AND b > 0 AND 10 * revenue * b <= 7 * last_week * a
