WITH sales AS ($restated_sales), checked AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
               AS check_date
    FROM sales
    WHERE action <> 'kept'
)
SELECT * FROM ($alerts_of_listed_days)
