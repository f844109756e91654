-- NULL counts of the customer report's non-null columns.
WITH report AS (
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
        SELECT customer_id, report_period,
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
        FROM detail GROUP BY customer_id, report_period
    ),
    cat AS (
        SELECT customer_id, report_period, product_type,
               row_number() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC, product_type) AS rn
        FROM detail WHERE product_type IS NOT NULL
        GROUP BY customer_id, report_period, product_type
    ),
    crf AS (
        SELECT customer_id, report_period, craftsman_id,
               row_number() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC, craftsman_id) AS rn
        FROM detail GROUP BY customer_id, report_period, craftsman_id
    )
    SELECT m.customer_id,
           e.customer_name,
           e.customer_address,
           e.customer_birthday,
           e.customer_email,
           CAST(m.money AS DECIMAL(15,2)) AS customer_money,
           m.platform_money,
           CAST(m.n AS INTEGER) AS count_order,
           m.avg_price_order,
           CAST(m.med AS DECIMAL(10,1)) AS median_time_order_completed,
           t.product_type AS top_product_category,
           r.craftsman_id AS top_craftsman_id,
           m.count_order_created,
           m.count_order_in_progress,
           m.count_order_delivery,
           m.count_order_done,
           m.count_order_not_done,
           m.report_period
    FROM m
    JOIN d_customer e ON e.customer_id = m.customer_id
    LEFT JOIN cat t ON t.customer_id = m.customer_id AND t.report_period = m.report_period AND t.rn = 1
    LEFT JOIN crf r ON r.customer_id = m.customer_id AND r.report_period = m.report_period AND r.rn = 1
),
counts AS (
    SELECT CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS customer_id, CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) AS customer_name, CAST(count(*) FILTER (WHERE customer_address IS NULL) AS BIGINT) AS customer_address, CAST(count(*) FILTER (WHERE customer_birthday IS NULL) AS BIGINT) AS customer_birthday, CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS customer_email, CAST(count(*) FILTER (WHERE customer_money IS NULL) AS BIGINT) AS customer_money, CAST(count(*) FILTER (WHERE platform_money IS NULL) AS BIGINT) AS platform_money, CAST(count(*) FILTER (WHERE count_order IS NULL) AS BIGINT) AS count_order, CAST(count(*) FILTER (WHERE avg_price_order IS NULL) AS BIGINT) AS avg_price_order, CAST(count(*) FILTER (WHERE top_product_category IS NULL) AS BIGINT) AS top_product_category, CAST(count(*) FILTER (WHERE top_craftsman_id IS NULL) AS BIGINT) AS top_craftsman_id, CAST(count(*) FILTER (WHERE count_order_created IS NULL) AS BIGINT) AS count_order_created, CAST(count(*) FILTER (WHERE count_order_in_progress IS NULL) AS BIGINT) AS count_order_in_progress, CAST(count(*) FILTER (WHERE count_order_delivery IS NULL) AS BIGINT) AS count_order_delivery, CAST(count(*) FILTER (WHERE count_order_done IS NULL) AS BIGINT) AS count_order_done, CAST(count(*) FILTER (WHERE count_order_not_done IS NULL) AS BIGINT) AS count_order_not_done, CAST(count(*) FILTER (WHERE report_period IS NULL) AS BIGINT) AS report_period
    FROM report
)
UNPIVOT counts ON customer_id, customer_name, customer_address, customer_birthday, customer_email, customer_money, platform_money, count_order, avg_price_order, top_product_category, top_craftsman_id, count_order_created, count_order_in_progress, count_order_delivery, count_order_done, count_order_not_done, report_period INTO NAME column_name VALUE null_count
