-- Amounts are in quarter cents, so that both medians are whole numbers.
WITH daily AS (
    SELECT *, (total * 400)::BIGINT AS quarters FROM ($known_store_days) WHERE total IS NOT NULL
), history AS (
    SELECT d.store_id, d.sale_date, d.total, d.quarters, h.quarters AS earlier,
           median(h.quarters) OVER (PARTITION BY d.store_id, d.sale_date) AS middle
    FROM (SELECT *, unnest(range(7, 85, 7))::INT AS age FROM daily) d
    JOIN daily h ON h.store_id = d.store_id AND h.sale_date = d.sale_date - age
), spreads AS (
    SELECT store_id, sale_date, total, quarters, middle, median(abs(earlier - middle)) AS spread
    FROM history
    GROUP BY store_id, sale_date, total, quarters, middle
    HAVING count(*) >= 6
)
SELECT store_id, sale_date, total AS revenue, middle / 400 AS median_revenue, spread / 400 AS mad,
       (quarters - middle) / spread AS score
FROM spreads
WHERE spread > 0 AND abs(quarters - middle) > 5 * spread
