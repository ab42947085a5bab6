SELECT sale_date, store_id, product_id, customer_id,
       new_units AS units_sold, new_amount AS total_amount, was_capped
FROM ($sales_before_and_after_capping)
