WITH gaps AS (
    SELECT store_id, loaded_at AS silent_from,
           lead(loaded_at) OVER (PARTITION BY store_id ORDER BY loaded_at) AS resumed_at
    FROM (SELECT DISTINCT store_id, loaded_at FROM fact_sales JOIN stores USING (store_id))
), measured AS (
    SELECT *, epoch_us(coalesce(resumed_at, (SELECT max(loaded_at) FROM fact_sales)))
              - epoch_us(silent_from) AS micros
    FROM gaps
)
SELECT store_id, silent_from, resumed_at, micros // 3600000000 AS silent_hours
FROM measured
WHERE micros > 36 * 3600000000
