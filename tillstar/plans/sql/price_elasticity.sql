WITH logs AS (
    SELECT *, ln(units_sold) AS y, ln(total_amount::DOUBLE / units_sold) AS x
    FROM (FROM fact_sales WHERE units_sold > 0 AND total_amount > 0)
    JOIN products USING (product_id)
    JOIN ($calendar_days) USING (sale_date)
    WHERE total_amount <= unit_price::DECIMAL(28, 2) * units_sold
), centred AS (
    SELECT product_id, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy
    FROM logs
    WINDOW w AS (PARTITION BY product_id, day_type, season, is_festival)
)
SELECT product_id, count(*) AS num_rows,
       CASE WHEN count(*) < 30 OR sum(dx * dx) < 0.001 THEN NULL
            WHEN abs(sum(dx * dy) / sum(dx * dx)) < 1e-6 THEN 0
            ELSE sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred
GROUP BY product_id
