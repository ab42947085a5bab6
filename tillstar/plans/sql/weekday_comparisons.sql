-- Every store and day, with the figures of that day and of the same weekday in four earlier weeks.
WITH grid AS (
    SELECT store_id,
           unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE
               AS check_date
    FROM stores
), lookups AS (
    SELECT *, unnest([0, 7, 14, 21, 28]) AS age FROM grid
)
SELECT l.store_id, check_date,
       coalesce((sum(total) FILTER (age = 0) * 100)::HUGEINT::DOUBLE / 100, 0) AS revenue,
       coalesce((sum(total) FILTER (age = 7) * 100)::HUGEINT::DOUBLE / 100, 0) AS last_week,
       count(d.sale_date) FILTER (age > 0)::INT AS days_found,
       coalesce((sum(total) FILTER (age > 0) * 100)::HUGEINT::DOUBLE
                / (100 * count(total) FILTER (age > 0)), 0) AS trailing_avg
FROM lookups l
LEFT JOIN ($known_store_days) d ON d.store_id = l.store_id AND d.sale_date = check_date - age
GROUP BY l.store_id, check_date
