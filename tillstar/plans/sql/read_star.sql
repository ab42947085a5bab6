SELECT sale_date, store_id, product_id, customer_id, units_sold, total_amount,
       store_name, region, city, product_name, category, unit_price, customer_segment
FROM fact_sales
LEFT JOIN stores USING (store_id)
LEFT JOIN products USING (product_id)
LEFT JOIN customers USING (customer_id)
