-- Mean order price per customer and month, rounded half up to cents with integer arithmetic.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, p.product_id, p.product_price, p.product_type, f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_craftsman k ON f.craftsman_id = k.craftsman_id
    JOIN d_product p ON f.product_id = p.product_id
)
SELECT customer_id, report_period, CAST(CAST((2 * CAST(sum(product_price) * 100 AS HUGEINT) + count(product_price)) // (2 * count(product_price)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) AS avg_price_order FROM detail GROUP BY customer_id, report_period
