-- Rows, distinct and repeated keys of each star table.
SELECT 'd_customer' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys
FROM (SELECT customer_name, customer_email, count(*) AS n FROM d_customer GROUP BY customer_name, customer_email)
UNION ALL
SELECT 'd_craftsman' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys
FROM (SELECT craftsman_name, craftsman_email, count(*) AS n FROM d_craftsman GROUP BY craftsman_name, craftsman_email)
UNION ALL
SELECT 'd_product' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys
FROM (SELECT product_name, product_description, product_price, count(*) AS n FROM d_product GROUP BY product_name, product_description, product_price)
UNION ALL
SELECT 'f_order' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys
FROM (SELECT product_id, craftsman_id, customer_id, order_created_date, count(*) AS n FROM f_order GROUP BY product_id, craftsman_id, customer_id, order_created_date)
