-- Days from creation to completion of every fact row.
SELECT order_id, CAST(order_completion_date - order_created_date AS INTEGER) AS days FROM f_order
