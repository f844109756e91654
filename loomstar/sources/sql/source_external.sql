-- External source: orders matched to their customer rows.
SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
       o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email,
       o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
       c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
FROM craft_products_orders o
JOIN external_customers c ON o.customer_id = c.customer_id
