WITH detail AS (
    SELECT f.customer_id, strftime(f.order_created_date, '%Y-%m') AS report_period, p.product_price
    FROM f_order f JOIN d_customer USING (customer_id) JOIN d_craftsman USING (craftsman_id) JOIN d_product p USING (product_id)
),
firsts AS (SELECT customer_id, min(report_period) AS first_period FROM detail GROUP BY customer_id),
sizes AS (SELECT first_period, count(*) AS new_customers FROM firsts GROUP BY first_period)
SELECT first_period, report_period,
       date_diff('month', CAST(first_period || '-01' AS date), CAST(report_period || '-01' AS date)) AS months_since,
       any_value(new_customers), count(DISTINCT customer_id), count(*),
       CAST(coalesce(sum(product_price), 0) AS decimal(25, 2))
FROM detail JOIN firsts USING (customer_id) JOIN sizes USING (first_period)
GROUP BY first_period, report_period
