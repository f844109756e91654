-- Category counts ranked within each customer-month; ties share a rank.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, p.product_id, p.product_price, p.product_type, f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_craftsman k ON f.craftsman_id = k.craftsman_id
    JOIN d_product p ON f.product_id = p.product_id
),
counts AS (SELECT customer_id, report_period, product_type, count(*) AS count_product FROM detail GROUP BY customer_id, report_period, product_type)
SELECT customer_id, report_period, product_type, CAST(count_product AS BIGINT) AS count_product,
       CAST(rank() OVER (PARTITION BY customer_id, report_period ORDER BY count_product DESC) AS BIGINT) AS rank_count_product
FROM counts
