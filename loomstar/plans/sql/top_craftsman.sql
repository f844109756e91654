-- Most used craftsman per customer-month, lowest id on a tie.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, p.product_id, p.product_price, p.product_type, f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_craftsman k ON f.craftsman_id = k.craftsman_id
    JOIN d_product p ON f.product_id = p.product_id
),
ranked AS (
    SELECT customer_id, report_period, craftsman_id,
           row_number() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC, craftsman_id) AS rn
    FROM detail GROUP BY customer_id, report_period, craftsman_id
)
SELECT customer_id, report_period, craftsman_id AS top_craftsman_id FROM ranked WHERE rn = 1
