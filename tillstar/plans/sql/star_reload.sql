-- Amounts are in millionths and ceilings in cents, so that all arithmetic is on integers.
WITH priced AS (
    SELECT d.*, trunc(base_units * coalesce(multiplier, 1))::HUGEINT AS units,
           units * (unit_price::DECIMAL(28, 2) * 100)::HUGEINT * (price_factor * 10000)::INT AS a
    FROM demand_lines d
    JOIN stores USING (store_id)
    JOIN products USING (product_id)
    LEFT JOIN product_mix USING (product_name)
    WHERE sale_date IS NOT NULL AND a IS NOT NULL AND units >= 1
), totalled AS (
    SELECT *, sum(a) OVER (PARTITION BY store_id, sale_date) AS t,
           (revenue_cap::DECIMAL(28, 2) * 100)::HUGEINT AS c
    FROM priced LEFT JOIN store_day_caps USING (store_id, sale_date)
)
SELECT demand_id, sale_date, store_id, product_id, customer_id,
       CASE WHEN t > c * 10000 AND t > 0 THEN greatest(1, units * c * 10000 // t)
            ELSE units END::INT AS units_sold,
       (CASE WHEN t > c * 10000 AND t > 0 THEN sign(a * c) * ((2 * abs(a * c) + t) // (2 * t))
             ELSE sign(a) * ((abs(a) + 5000) // 10000) END * 0.01)::DECIMAL(18, 2) AS total_amount
FROM totalled
