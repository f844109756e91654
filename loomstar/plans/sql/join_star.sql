-- The order detail: every fact joined to its three dimensions by id.
SELECT f.order_id, f.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
       f.craftsman_id, p.product_id, p.product_price, p.product_type,
       CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS diff_order_date,
       f.order_status, strftime(f.order_created_date, '%Y-%m') AS report_period
FROM f_order f
JOIN d_customer c ON f.customer_id = c.customer_id
JOIN d_craftsman k ON f.craftsman_id = k.craftsman_id
JOIN d_product p ON f.product_id = p.product_id
