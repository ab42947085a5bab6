SELECT demand_id, unit_price,
       round(unit_price::DECIMAL(30, 2) * base_units * price_factor, 2)::DECIMAL(18, 2)
           AS total_amount
FROM demand_lines LEFT JOIN products USING (product_id)
