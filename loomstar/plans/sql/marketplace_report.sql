-- Monthly marketplace report: one row per report_period with an order.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, p.product_id, p.product_price, p.product_type, f.order_status,
           CAST(f.order_completion_date - f.order_created_date AS INTEGER) AS days,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_customer c ON f.customer_id = c.customer_id
    JOIN d_craftsman k ON f.craftsman_id = k.craftsman_id
    JOIN d_product p ON f.product_id = p.product_id
),
m AS (
    SELECT report_period,
           sum(product_price) AS money,
           CAST((CAST(sum(product_price) * 100 AS HUGEINT) + 500) // 1000 AS BIGINT) AS platform_money,
           count(*) AS n,
           CAST(CAST((2 * CAST(sum(product_price) * 100 AS HUGEINT) + count(product_price)) // (2 * count(product_price)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) AS avg_price_order,
           quantile_cont(days, 0.5) AS med,
           CAST(count(*) FILTER (WHERE order_status = 'created') AS BIGINT) AS count_order_created,
       CAST(count(*) FILTER (WHERE order_status = 'in progress') AS BIGINT) AS count_order_in_progress,
       CAST(count(*) FILTER (WHERE order_status = 'delivery') AS BIGINT) AS count_order_delivery,
       CAST(count(*) FILTER (WHERE order_status = 'done') AS BIGINT) AS count_order_done,
           CAST(count(*) FILTER (WHERE order_status <> 'done') AS BIGINT) AS count_order_not_done
    FROM detail GROUP BY report_period
),
cat AS (
    SELECT report_period, product_type,
           row_number() OVER (PARTITION BY report_period ORDER BY count(*) DESC, product_type) AS rn
    FROM detail WHERE product_type IS NOT NULL
    GROUP BY report_period, product_type
),
crf AS (
    SELECT report_period, craftsman_id,
           row_number() OVER (PARTITION BY report_period ORDER BY count(*) DESC, craftsman_id) AS rn
    FROM detail GROUP BY report_period, craftsman_id
)
SELECT m.report_period,
       CAST(m.money AS DECIMAL(25,2)) AS orders_money,
       m.platform_money,
       CAST(m.n AS BIGINT) AS count_order,
       m.avg_price_order,
       CAST(m.med AS DECIMAL(10,1)) AS median_time_order_completed,
       t.product_type AS top_product_category,
       r.craftsman_id AS top_craftsman_id,
       m.count_order_created,
       m.count_order_in_progress,
       m.count_order_delivery,
       m.count_order_done,
       m.count_order_not_done
FROM m
LEFT JOIN cat t ON t.report_period = m.report_period AND t.rn = 1
LEFT JOIN crf r ON r.report_period = m.report_period AND r.rn = 1
