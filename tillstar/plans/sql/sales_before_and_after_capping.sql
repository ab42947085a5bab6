WITH in_cents AS (
    SELECT f.*, (total_amount::DECIMAL(28, 2) * 100)::HUGEINT AS a,
           (revenue_cap::DECIMAL(28, 2) * 100)::HUGEINT AS c,
           (sum(total_amount) OVER (PARTITION BY store_id, sale_date) * 100)::HUGEINT AS t
    FROM fact_sales f LEFT JOIN store_day_caps USING (store_id, sale_date)
)
SELECT *, coalesce(t > c AND t > 0, false) AS was_capped,
       CASE WHEN was_capped AND units_sold IS NOT NULL THEN greatest(1, units_sold * c // t)
            ELSE units_sold END::INT AS new_units,
       CASE WHEN was_capped THEN sign(a * c) * ((2 * abs(a * c) + t) // (2 * t)) * 0.01
            ELSE total_amount END::DECIMAL(18, 2) AS new_amount
FROM in_cents
