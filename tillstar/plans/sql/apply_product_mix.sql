SELECT demand_id, product_id, coalesce(m.multiplier, 1)::DECIMAL(4, 2) AS multiplier,
       trunc(base_units * coalesce(m.multiplier, 1))::INT AS units_sold
FROM demand_lines LEFT JOIN products USING (product_id) LEFT JOIN product_mix m USING (product_name)
WHERE units_sold >= 1
