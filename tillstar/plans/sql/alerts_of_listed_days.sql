-- The alerts that the rows of "sales" give on the days in "checked".
WITH lookups AS (
    SELECT check_date, unnest([0, 7, 14, 21, 28]) AS age FROM checked
), daily AS (
    SELECT store_id, sale_date, (sum(total_amount) * 100)::HUGEINT AS cents FROM sales GROUP BY ALL
), comparisons AS (
    SELECT check_date, store_id,
           coalesce(sum(cents) FILTER (age = 0), 0)::DOUBLE / 100 AS revenue,
           CASE WHEN count(*) FILTER (age > 0) >= 3
                THEN sum(cents) FILTER (age > 0)::DOUBLE / (100 * count(cents) FILTER (age > 0))
           END AS average,
           sum(cents) FILTER (age = 7)::DOUBLE / 100 AS last_week
    FROM lookups JOIN daily ON sale_date = check_date - age
    GROUP BY check_date, store_id
), baselines AS (
    SELECT *, unnest([1, 2]) AS method, unnest([average, last_week]) AS baseline FROM comparisons
)
SELECT check_date, method, store_id, store_name, revenue, baseline,
       (revenue - baseline) / baseline AS pct_change
FROM baselines JOIN stores USING (store_id)
WHERE baseline > 0 AND pct_change <= -0.3::DOUBLE
