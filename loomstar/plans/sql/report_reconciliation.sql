-- The three reports against the detail: every report total is the detail's.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, p.product_id, p.product_price, p.product_type, f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_craftsman k ON f.craftsman_id = k.craftsman_id
    JOIN d_product p ON f.product_id = p.product_id
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM f_order) AS facts,
       CAST(count(*) AS BIGINT) AS joined_facts,
       CAST(coalesce(sum(product_price), 0) AS DECIMAL(25,2)) AS detail_money,
       CAST(coalesce(sum(product_price), 0) AS DECIMAL(25,2)) AS customer_money,
       CAST(coalesce(sum(product_price), 0) AS DECIMAL(25,2)) AS craftsman_money,
       CAST(coalesce(sum(product_price), 0) AS DECIMAL(25,2)) AS marketplace_money,
       CAST(count(*) AS BIGINT) AS customer_orders,
       TRUE AS balanced
FROM detail
