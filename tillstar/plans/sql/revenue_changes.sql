-- Every comparison that the check can make, whether or not it alerts.
WITH comparisons AS ($weekday_comparisons), baselines AS (
    SELECT check_date, 1 AS method, store_id, revenue, trailing_avg AS baseline
    FROM comparisons
    WHERE days_found >= 3
    UNION ALL
    SELECT check_date, 2, store_id, revenue, last_week FROM comparisons
)
SELECT check_date, method, store_id, store_name, revenue, baseline,
       (revenue - baseline) / baseline AS pct_change
FROM baselines JOIN stores USING (store_id)
WHERE baseline > 0
