WITH seen AS (
    SELECT store_id, sale_date + age AS check_date, age, (sum(total_amount) * 100)::HUGEINT AS cents
    FROM (SELECT *, unnest([0, 7, 14, 21, 28]) AS age FROM fact_sales JOIN stores USING (store_id))
    WHERE loaded_at < sale_date + age + 1 + INTERVAL 6 HOUR
    GROUP BY ALL
), comparisons AS (
    SELECT check_date, store_id,
           coalesce(sum(cents) FILTER (age = 0), 0)::DOUBLE / 100 AS revenue,
           CASE WHEN count(*) FILTER (age > 0) >= 3
                THEN sum(cents) FILTER (age > 0)::DOUBLE / (100 * count(cents) FILTER (age > 0))
           END AS average,
           sum(cents) FILTER (age = 7)::DOUBLE / 100 AS last_week
    FROM seen
    WHERE check_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
    GROUP BY check_date, store_id
), early AS (
    SELECT check_date, method, store_id, (revenue - baseline) / baseline AS early_change
    FROM (SELECT *, unnest([1, 2]) AS method, unnest([average, last_week]) AS baseline
          FROM comparisons)
    WHERE baseline > 0 AND early_change <= -0.3::DOUBLE
)
SELECT check_date, method, store_id,
       CASE WHEN early_change IS NULL THEN 'missed'
            WHEN pct_change IS NULL THEN 'withdrawn'
            ELSE 'confirmed' END AS verdict,
       early_change, pct_change AS final_change
FROM early FULL JOIN ($anomaly_backfill) USING (check_date, method, store_id)
