-- Most ordered non-NULL product type per customer-month, lowest on a tie.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, p.product_id, p.product_price, p.product_type, f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_craftsman k ON f.craftsman_id = k.craftsman_id
    JOIN d_product p ON f.product_id = p.product_id
),
groups AS (SELECT DISTINCT customer_id, report_period FROM detail),
ranked AS (
    SELECT customer_id, report_period, product_type,
           row_number() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC, product_type) AS rn
    FROM detail WHERE product_type IS NOT NULL GROUP BY customer_id, report_period, product_type
)
SELECT g.customer_id, g.report_period, r.product_type AS top_product_category
FROM groups g LEFT JOIN ranked r ON r.customer_id = g.customer_id AND r.report_period = g.report_period AND r.rn = 1
