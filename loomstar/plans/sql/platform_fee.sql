-- Monthly spend per customer with the 10% fee, exact and rounded half away from zero.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, p.product_id, p.product_price, p.product_type, f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_craftsman k ON f.craftsman_id = k.craftsman_id
    JOIN d_product p ON f.product_id = p.product_id
)
SELECT customer_id, report_period,
       CAST(sum(product_price) AS DECIMAL(15,2)) AS customer_money,
       CAST(CAST(sum(product_price) AS DECIMAL(15,2)) * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(17,3)) AS platform_money_exact,
       CAST((CAST(sum(product_price) * 100 AS HUGEINT) + 500) // 1000 AS BIGINT) AS platform_money
FROM detail GROUP BY customer_id, report_period
