-- Source 1 as order records, row for row.
SELECT order_id, order_created_date, order_completion_date, order_status,
       craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
       product_id, product_name, product_description, product_type, product_price,
       customer_id, customer_name, customer_address, customer_birthday, customer_email
FROM craft_market_wide
