-- Craftsmen numbered within each customer-month by order count, ties by id.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, p.product_id, p.product_price, p.product_type, f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_craftsman k ON f.craftsman_id = k.craftsman_id
    JOIN d_product p ON f.product_id = p.product_id
),
counts AS (SELECT customer_id, report_period, craftsman_id, count(*) AS order_count FROM detail GROUP BY customer_id, report_period, craftsman_id)
SELECT customer_id, report_period, craftsman_id, CAST(order_count AS BIGINT) AS order_count,
       CAST(row_number() OVER (PARTITION BY customer_id, report_period ORDER BY order_count DESC, craftsman_id) AS BIGINT) AS top_craftsman
FROM counts
