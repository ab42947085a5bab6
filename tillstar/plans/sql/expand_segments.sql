SELECT row_number() OVER (ORDER BY batch_id) AS customer_id, batch_id, customer_segment
FROM (SELECT *, unnest(range(members)) FROM segment_sizes WHERE members > 0)
