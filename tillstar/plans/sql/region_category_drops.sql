WITH daily AS (
    SELECT region, category, sale_date, (sum(total_amount) * 100)::HUGEINT AS cents
    FROM fact_sales JOIN stores USING (store_id) JOIN products USING (product_id)
    GROUP BY ALL
), comparisons AS (
    SELECT sale_date + age AS check_date, region, category,
           coalesce(sum(cents) FILTER (age = 0), 0)::DOUBLE / 100 AS revenue,
           CASE WHEN count(*) FILTER (age > 0) >= 3
                THEN sum(cents) FILTER (age > 0)::DOUBLE / (100 * count(cents) FILTER (age > 0))
           END AS average,
           sum(cents) FILTER (age = 7)::DOUBLE / 100 AS last_week
    FROM (SELECT *, unnest([0, 7, 14, 21, 28]) AS age FROM daily)
    GROUP BY 1, 2, 3
)
SELECT check_date, method, region, category, revenue, baseline,
       (revenue - baseline) / baseline AS pct_change
FROM (SELECT *, unnest([1, 2]) AS method, unnest([average, last_week]) AS baseline FROM comparisons)
WHERE check_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
  AND baseline > 0 AND pct_change <= -0.3::DOUBLE
